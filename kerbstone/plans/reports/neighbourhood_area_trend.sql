WITH listed AS (
         SELECT @filled(desc_barrio_local) AS desc_barrio, snapshot_month, @number(superficie_es) AS area
         FROM terrace_snapshots
         WHERE id_terraza IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY snapshot_month, id_terraza ORDER BY row_no) = 1
     ),
     totals AS (
         SELECT desc_barrio, snapshot_month, count(*) AS n_terraces, coalesce(sum(2 * area), 0) AS superficie_to
         FROM listed WHERE desc_barrio IS NOT NULL GROUP BY ALL
     )
SELECT *, lag(snapshot_month) OVER months AS previous_month,
       superficie_to / nullif(lag(superficie_to) OVER months, 0) AS growth_factor
FROM totals
WINDOW months AS (PARTITION BY desc_barrio ORDER BY snapshot_month)
