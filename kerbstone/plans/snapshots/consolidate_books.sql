SELECT DISTINCT * EXCLUDE (row_no, source_file) FROM books
