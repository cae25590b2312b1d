WITH headers AS (
    SELECT file_name, file_family, string_split(line, ';') AS names,
           first(string_split(line, ';')) OVER (PARTITION BY file_family ORDER BY file_name) AS baseline
    FROM @register_lines
    WHERE line_no = 1
)
SELECT file_name, file_family, len(names)::INT AS n_columns,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(baseline, name)])) AS added_columns,
       list_sort(list_distinct([name FOR name IN baseline IF NOT list_contains(names, name)])) AS missing_columns,
       [name FOR name IN names IF list_contains(baseline, name)]
           <> [name FOR name IN baseline IF list_contains(names, name)] AS reordered
FROM headers
