SELECT row_no, id_local, @spelt(ref_licencia) AS ref_licencia, @spelt(desc_tipo_licencia) AS desc_tipo_licencia,
       @spelt(desc_tipo_situacion_licencia) AS desc_tipo_situacion_licencia, @spelt(fecha_dec_lic) AS fecha_dec_lic,
       @spelt(desc_distrito_local) AS desc_distrito_local, @spelt(desc_barrio_local) AS desc_barrio_local,
       @spelt(desc_vial_edificio) AS desc_vial_edificio, num_edificio, @spelt(coordenada_x_local) AS coordenada_x_local,
       @spelt(coordenada_y_local) AS coordenada_y_local, @spelt(desc_situacion_local) AS desc_situacion_local,
       @spelt(rotulo) AS rotulo, aforo, @spelt(nombre_agrupacion) AS nombre_agrupacion,
       @spelt(observaciones) AS observaciones
FROM licences
