(SELECT file_family, file_name, line_no,
        [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
 FROM @register_lines
 WHERE line <> ''
   AND (line_no = 1 OR NOT regexp_full_match(line, '((("([^"]|"")*")?[^";][^;]*|"([^"]|"")*")?;)*"([^"]|"")*')))
