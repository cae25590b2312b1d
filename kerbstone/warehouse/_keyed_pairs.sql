(SELECT *,
        dense_rank() OVER (ORDER BY fecha NULLS FIRST) AS id_fecha,
        dense_rank() OVER (ORDER BY @licence_attributes) AS id_licencia,
        dense_rank() OVER (ORDER BY desc_distrito, desc_barrio, desc_vial_edif, num_edif NULLS FIRST,
                           cod_postal NULLS FIRST, coordenadas_x NULLS FIRST, coordenadas_y NULLS FIRST) AS id_ubicacion
 FROM @pairs(licences))
