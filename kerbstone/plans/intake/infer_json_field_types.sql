SELECT field.key AS field_name,
       CASE field.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                       WHEN 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type,
       count(*) AS n_lines,
       count(DISTINCT file_name) AS n_files
FROM @book_objects books, json_each(books.line) field
GROUP BY 1, 2
