SELECT l.row_no, l.id_local, p.row_no AS premises_row_no, @clean(p.desc_barrio_local) AS desc_barrio,
       CASE WHEN p.landed_at < l.landed_at THEN 0
            ELSE (epoch_us(p.landed_at) - epoch_us(l.landed_at)) // 1000000 END AS wait_seconds
FROM licences_next l
LEFT JOIN premises_next p ON l.id_local = p.id_local
QUALIFY row_number() OVER (PARTITION BY l.row_no ORDER BY p.landed_at, p.row_no) = 1
