(SELECT t.row_no AS terrace_row_no, l.row_no AS licence_row_no, t.id_local, t.id_terraza, l.fecha_dec_lic AS fecha,
        @spelt(l.ref_licencia) AS ref_licencia, @spelt(l.desc_tipo_licencia) AS desc_tipo_licencia,
        @spelt(l.desc_tipo_situacion_licencia) AS desc_tipo_situacion_licencia, @spelt(l.rotulo) AS rotulo,
        @spelt(t.desc_distrito_local) AS desc_distrito, @spelt(t.desc_barrio_local) AS desc_barrio,
        @spelt(t.desc_vial_edificio) AS desc_vial_edif, t.num_edificio AS num_edif, t.cod_postal,
        t.coordenada_x_local AS coordenadas_x, t.coordenada_y_local AS coordenadas_y,
        @spelt(t.desc_situacion_local) AS desc_situacion_local, @spelt(t.desc_nombre) AS desc_nombre,
        @spelt(t.desc_situacion_terraza) AS desc_situacion_terraza,
        @spelt(t.desc_periodo_terraza) AS desc_periodo_terraza,
        @spelt(t.desc_ubicacion_terraza) AS desc_ubicacion_terraza,
        t.superficie_es, t.superficie_to, t.mesas_es AS mesas, t.sillas_es AS sillas
 FROM @prepared_terraces t
 JOIN @kept_licences($1) l ON t.id_local IS NOT DISTINCT FROM l.id_local)
