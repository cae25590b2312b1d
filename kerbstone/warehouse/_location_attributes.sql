desc_distrito, desc_barrio, desc_vial_edif, num_edif, cod_postal, coordenadas_x, coordenadas_y
