SELECT file_name, line_no,
       coalesce(CASE WHEN json_type(line, '$._id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(line, '$._id') END,
                @json_string('$._id'), @json_string('$._id."$oid"')) AS source_id,
       @json_string('$.title') AS title,
       @json_string('$.isbn') AS isbn,
       CASE WHEN json_type(line, '$.pageCount') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(line, '$.pageCount') AS BIGINT) END AS page_count,
       @json_string('$.published."$date"') AS published_text,
       @json_string('$.summary') AS summary,
       @json_string('$.status') AS pub_status,
       @json_strings('$.authors') AS authors,
       @json_strings('$.categories') AS categories
FROM @book_objects
