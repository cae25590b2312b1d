SELECT terrace_row_no, licence_row_no, id_local, id_terraza, fecha, ref_licencia, desc_tipo_situacion_licencia,
       desc_barrio, superficie_to
FROM @pairs(licences_next)
