(SELECT line.file_family, file_name, line.line_no, header.fields AS names,
        [@present(field) FOR field IN line.fields] AS fields
 FROM @split_lines line
 JOIN @split_lines header USING (file_name)
 WHERE header.line_no = 1 AND line.line_no <> 1 AND len(line.fields) <= len(header.fields))
