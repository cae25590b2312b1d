WITH readable AS (SELECT * FROM licences WHERE fecha_dec_lic IS NULL OR @date(fecha_dec_lic) IS NOT NULL),
     survivors AS (
         SELECT 'terraces' AS dataset, count(*) AS n_accepted, count(*) AS n_kept FROM @prepared_terraces
         UNION ALL SELECT 'licences', count(*), (SELECT count(*) FROM @kept_licences(licences)) FROM readable
     )
SELECT dataset, n_rows, columns_dropped, cells_dropped, coalesce(n_rows - n_accepted, 0) AS rows_rejected,
       coalesce(n_accepted - n_kept, 0) AS duplicates_removed, coalesce(n_kept, n_rows) AS rows_out
FROM (@sparse_column_audit)
LEFT JOIN survivors USING (dataset)
