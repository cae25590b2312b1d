SELECT row_no, id_local, num_edificio, seccion_censal, planta, fachada_m, num_puesto FROM premises
