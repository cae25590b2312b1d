CASE WHEN json_type(line, $1) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(line, $1 || '[*]'))
     THEN json_extract_string(line, $1 || '[*]') END
