SELECT dataset, column_name, kind, count(*) - count(spelling) AS n_missing, count(DISTINCT spelling) AS n_distinct,
       count(*) FILTER (CASE kind WHEN 'text' THEN @clean(spelling) = ''
                                 ELSE try_cast(spelling AS DOUBLE) IN (0, -1) END)
           AS n_placeholder,
       max(length(spelling)) FILTER (kind = 'text')::INT AS max_length
FROM (@profiled(terraces) UNION ALL @profiled(premises) UNION ALL @profiled(licences))
GROUP BY ALL
