SELECT row_no AS terrace_row_no, desc_distrito_local AS desc_distrito, desc_barrio_local AS desc_barrio,
       desc_vial_edificio AS desc_vial_edif, num_edificio AS num_edif, coordenada_x_local AS coordenadas_x,
       coordenada_y_local AS coordenadas_y, mesas_es AS mesas, sillas_es AS sillas
FROM terraces
