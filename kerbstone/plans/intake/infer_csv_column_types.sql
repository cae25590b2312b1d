WITH cells AS (
    SELECT file_family, unnest(names) AS column_name, unnest(fields) AS field FROM @records
    UNION ALL
    SELECT file_family, unnest(fields), NULL FROM @split_lines WHERE line_no = 1
)
SELECT file_family, column_name, count(field) AS n_values,
       CASE WHEN count(field) > 0 AND count(@integer(field)) = count(field) THEN 'bigint'
            WHEN count(@number(field)) FILTER (field NOT LIKE '%,%') = count(field) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_family, column_name
