SELECT x.row_no AS terrace_row_no, y.row_no AS licence_row_no, x.id_local, id_terraza, @site_of_side(x), cod_postal,
       @spelt(desc_nombre) AS desc_nombre, @spelt(desc_situacion_terraza) AS desc_situacion_terraza,
       @spelt(desc_periodo_terraza) AS desc_periodo_terraza, @spelt(desc_ubicacion_terraza) AS desc_ubicacion_terraza,
       superficie_es, mesas_es, sillas_es, superficie_to, ratio_superficie_id,
       @spelt(ref_licencia) AS ref_licencia, @spelt(desc_tipo_licencia) AS desc_tipo_licencia,
       @spelt(desc_tipo_situacion_licencia) AS desc_tipo_situacion_licencia, fecha_dec_lic, @site_of_side(y)
FROM @prepared_terraces x
JOIN @kept_licences(licences) y ON x.id_local IS NOT DISTINCT FROM y.id_local
