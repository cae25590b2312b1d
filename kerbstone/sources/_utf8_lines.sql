(SELECT file_name, line_no, try(decode(raw_line)) AS line FROM landing_lines WHERE prefix(file_name, $1))
