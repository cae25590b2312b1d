WITH terraces AS MATERIALIZED (SELECT {file: file_name, line_no: line_no} AS row_no, * FROM (@ingest_terraces_csv)),
     licences AS MATERIALIZED (SELECT {file: file_name, line_no: line_no} AS row_no, * FROM (@ingest_licences_csv))
SELECT @fact_attributes, terrace_row_no.file AS terrace_file, terrace_row_no.line_no AS terrace_line_no,
       licence_row_no.file AS licence_file, licence_row_no.line_no AS licence_line_no
FROM @pairs(licences)
