RENAME (row_no AS row_no_$1, desc_distrito_local AS desc_distrito_local_$1, desc_barrio_local AS desc_barrio_local_$1,
        desc_vial_edificio AS desc_vial_edificio_$1, num_edificio AS num_edificio_$1,
        coordenada_x_local AS coordenada_x_local_$1, coordenada_y_local AS coordenada_y_local_$1,
        desc_situacion_local AS desc_situacion_local_$1, rotulo AS rotulo_$1, observaciones AS observaciones_$1)
