CASE WHEN json_type(line, $1) = 'VARCHAR' THEN json_extract_string(line, $1) END
