WITH compared AS (
    SELECT t.column_name, t.cell = l.cell AS is_equal, true AS is_pair
    FROM @site_cells(terraces) t
    JOIN @site_cells(licences) l ON t.id_local IS NOT DISTINCT FROM l.id_local AND t.column_name = l.column_name
    WHERE t.row_no IN (SELECT row_no FROM @prepared_terraces)
      AND l.row_no IN (SELECT row_no FROM @kept_licences(licences))
)
SELECT column_name, count(*) FILTER (is_equal) AS n_equal, count(*) FILTER (NOT is_equal) AS n_different,
       count(is_pair) - count(is_equal) AS n_missing
FROM (SELECT unnest(regexp_extract_all('@site_columns', '\w+')) AS column_name)
LEFT JOIN compared USING (column_name)
GROUP BY column_name
