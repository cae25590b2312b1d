SELECT row_no, id_local, rotulo, ref_licencia, desc_tipo_licencia, desc_tipo_situacion_licencia, fecha_dec_lic
FROM @kept_licences(licences_next)
