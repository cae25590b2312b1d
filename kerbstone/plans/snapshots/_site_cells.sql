(SELECT *
 FROM (SELECT row_no, id_local, @clean(desc_distrito_local) AS desc_distrito_local,
              @clean(desc_barrio_local) AS desc_barrio_local, @clean(desc_vial_edificio) AS desc_vial_edificio,
              @clean(num_edificio::VARCHAR) AS num_edificio,
              (@number(coordenada_x_local) + 0.0)::VARCHAR AS coordenada_x_local,
              (@number(coordenada_y_local) + 0.0)::VARCHAR AS coordenada_y_local,
              @clean(desc_situacion_local) AS desc_situacion_local, @clean(rotulo) AS rotulo
       FROM $1)
 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (@site_columns)))
