SELECT row_no, @number(coordenada_x_local) AS coordenada_x_local, @number(coordenada_y_local) AS coordenada_y_local
FROM premises
