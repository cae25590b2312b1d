SELECT snapshot_month, desc_barrio_local, count(*) AS n_rows,
       coalesce(sum(2 * @number(superficie_es)), 0) AS superficie_to
FROM (SELECT DISTINCT * FROM terrace_snapshots)
WHERE desc_barrio_local IS NOT NULL AND (superficie_es IS NULL OR @number(superficie_es) IS NOT NULL)
GROUP BY 1, 2
