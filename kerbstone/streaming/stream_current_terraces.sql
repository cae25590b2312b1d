SELECT id_terraza, snapshot_month, row_no, id_local, @clean(desc_situacion_terraza) AS desc_situacion_terraza,
       @number(superficie_es) AS superficie_es, mesas_es, sillas_es
FROM terrace_snapshots
WHERE id_terraza IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_terraza ORDER BY snapshot_month DESC, row_no) = 1
