SELECT file_name,
       nullif(regexp_extract(file_name, '^(Licencias_Locales|Terrazas|Locales|books)'), '') AS file_family,
       [digits FOR digits IN regexp_extract_all(file_name, '[0-9]+') IF length(digits) = 6][1]::INT AS snapshot_month,
       count(*) AS n_lines,
       count(*) FILTER (octet_length(raw_line) = 0) AS n_empty,
       sum(octet_length(raw_line))::BIGINT AS n_bytes
FROM landing_lines
GROUP BY file_name
