WITH dated AS (SELECT * REPLACE (@date(fecha_dec_lic) AS fecha_dec_lic) FROM licences)
SELECT t.row_no, id_terraza, t.id_local, count(l.row_no) OVER (PARTITION BY t.row_no) AS n_candidates,
       l.row_no AS licence_row_no, fecha_dec_lic, @clean(ref_licencia) AS ref_licencia,
       @clean(desc_tipo_situacion_licencia) AS desc_tipo_situacion_licencia
FROM terraces t
LEFT JOIN dated l ON t.id_local = l.id_local AND fecha_dec_lic IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.row_no ORDER BY fecha_dec_lic DESC, l.row_no) = 1
