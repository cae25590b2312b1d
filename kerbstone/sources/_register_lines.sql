(SELECT * REPLACE (CASE WHEN line_no = 1 THEN lower(ltrim(line, chr(65279))) ELSE line END AS line)
 FROM (SELECT 'Terrazas' AS file_family, * FROM @latin1_lines('Terrazas')
       UNION ALL SELECT 'Locales', * FROM @latin1_lines('Locales')
       UNION ALL SELECT 'Licencias_Locales', * FROM @utf8_lines('Licencias_Locales')))
