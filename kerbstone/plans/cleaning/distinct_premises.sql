SELECT DISTINCT * EXCLUDE (row_no) FROM premises
