WITH parsed AS (
         SELECT row_no, id_local, @number(coordenada_x_local) AS x, @number(coordenada_y_local) AS y,
                @filled(desc_barrio_local) AS barrio, @filled(desc_vial_edificio) AS street, num_edificio
         FROM premises
     ),
     located AS (SELECT * FROM parsed WHERE x > 0 AND y > 0),
     buildings AS (SELECT barrio, street, num_edificio, avg(x) AS x, avg(y) AS y FROM located WHERE num_edificio > 0
                   GROUP BY ALL),
     streets AS (SELECT barrio, street, avg(x) AS x, avg(y) AS y FROM located GROUP BY ALL)
SELECT p.row_no, p.id_local, coalesce(own.x, b.x, s.x) AS x, coalesce(own.y, b.y, s.y) AS y,
       CASE WHEN own.x IS NOT NULL THEN 'own' WHEN b.x IS NOT NULL THEN 'building' WHEN s.x IS NOT NULL THEN 'street'
            ELSE 'none' END AS origin
FROM parsed p
LEFT JOIN buildings b USING (barrio, street, num_edificio)
LEFT JOIN streets s USING (barrio, street)
LEFT JOIN located own USING (row_no)
