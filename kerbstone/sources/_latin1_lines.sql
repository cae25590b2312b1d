(SELECT file_name, line_no,
        coalesce(array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''),
                 '') AS line
 FROM landing_lines
 WHERE prefix(file_name, $1))
