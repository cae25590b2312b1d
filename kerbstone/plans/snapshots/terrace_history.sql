WITH deliveries AS (
         SELECT *, 202104 AS snapshot_month, 0 AS origin FROM terraces
         UNION ALL BY NAME SELECT *, 1 AS origin FROM terrace_snapshots
     ),
     calendar AS (
         SELECT snapshot_month, row_number() OVER months AS entry, lead(snapshot_month) OVER months AS next_month
         FROM (SELECT DISTINCT snapshot_month FROM deliveries)
         WINDOW months AS (ORDER BY snapshot_month)
     ),
     listings AS (
         SELECT id_terraza, snapshot_month,
                {id_local: id_local, desc_situacion_terraza: @clean(desc_situacion_terraza),
                 superficie_es: @number(superficie_es), mesas_es: mesas_es, sillas_es: sillas_es} AS state
         FROM deliveries
         WHERE id_terraza IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id_terraza, snapshot_month ORDER BY origin, row_no) = 1
     ),
     runs AS (
         SELECT id_terraza, state, min(snapshot_month) AS valid_from, arg_max_null(next_month, entry) AS valid_to
         FROM (SELECT *, entry - row_number() OVER (PARTITION BY id_terraza, state ORDER BY entry) AS island
               FROM listings JOIN calendar USING (snapshot_month))
         GROUP BY id_terraza, state, island
     )
SELECT id_terraza, row_number() OVER (PARTITION BY id_terraza ORDER BY valid_from)::INT AS version_no, valid_from,
       valid_to, state.*
FROM runs
