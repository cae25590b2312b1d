SELECT DISTINCT id_local, rotulo, desc_situacion_local FROM @pairs(licences)
