desc_distrito_local, desc_barrio_local, desc_vial_edificio, num_edificio, coordenada_x_local, coordenada_y_local,
desc_situacion_local, rotulo
