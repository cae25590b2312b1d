SELECT DISTINCT id_terraza, desc_nombre, desc_situacion_terraza, desc_periodo_terraza, desc_ubicacion_terraza
FROM @pairs(licences)
