WITH deliveries AS (
         SELECT *, 202104 AS snapshot_month, 0 AS origin FROM terraces
         UNION ALL BY NAME SELECT *, 1 AS origin FROM terrace_snapshots
     ),
     standing AS (
         SELECT id_local, snapshot_month AS as_of_month, id_terraza, @number(superficie_es) AS superficie_es, mesas_es,
                sillas_es
         FROM deliveries
         WHERE id_terraza IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id_terraza, snapshot_month ORDER BY origin, row_no) = 1
     ),
     decided AS (
         SELECT row_no AS licence_row_no, id_local, fecha_dec_lic AS fecha,
                (SELECT max(snapshot_month) FROM (SELECT DISTINCT snapshot_month FROM deliveries)
                 WHERE snapshot_month <= 100 * year(fecha_dec_lic) + month(fecha_dec_lic)) AS as_of_month
         FROM @kept_licences(licences_next)
     )
SELECT * FROM decided LEFT JOIN standing USING (id_local, as_of_month)
