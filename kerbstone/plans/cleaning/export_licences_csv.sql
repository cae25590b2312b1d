SELECT row_no, id_local, nullif(ref_licencia, '') AS ref_licencia, nullif(desc_tipo_licencia, '') AS desc_tipo_licencia,
       nullif(desc_tipo_situacion_licencia, '') AS desc_tipo_situacion_licencia, nullif(rotulo, '') AS rotulo,
       fecha_dec_lic, nullif(desc_barrio_local, '') AS desc_barrio_local, coordenada_x_local, coordenada_y_local,
       nullif(observaciones, '') AS observaciones
FROM @kept_licences(licences)
