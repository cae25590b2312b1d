(SELECT *, @number(superficie_es) AS area, @number(coordenada_x_local) AS x, @number(coordenada_y_local) AS y
 FROM terraces
 WHERE id_terraza IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY id_terraza ORDER BY row_no) = 1)
