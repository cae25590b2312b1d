(SELECT * FROM (SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM @utf8_lines('books'))
 WHERE json_type(line) = 'OBJECT')
