SELECT DISTINCT file_name, dataset
FROM landing_lines
JOIN (VALUES ('Terrazas', 'terraces'), ('Locales', 'premises'), ('Licencias_Locales', 'licences'), ('books', 'books'))
     families(name_start, dataset) ON prefix(file_name, name_start)
