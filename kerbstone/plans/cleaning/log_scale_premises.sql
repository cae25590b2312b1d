SELECT * EXCLUDE (nombre_agrupacion, num_puesto, escalera, observaciones)
         REPLACE (@scaled(id_local) AS id_local, @scaled(num_edificio) AS num_edificio,
                  @scaled(coordenada_x_local) AS coordenada_x_local, @scaled(coordenada_y_local) AS coordenada_y_local,
                  @scaled(seccion_censal) AS seccion_censal, @scaled(planta) AS planta, @scaled(fachada_m) AS fachada_m)
FROM (SELECT * REPLACE (@read_coordinates) FROM premises)
