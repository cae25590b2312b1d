SELECT p.row_no, p.id_local, count(id_terraza) AS n_terraces,
       coalesce(sum(sillas_es) FILTER (sillas_es > 0), 0)::BIGINT AS sillas
FROM (SELECT row_no, id_local, @number(coordenada_x_local) AS x, @number(coordenada_y_local) AS y FROM premises) p
LEFT JOIN (SELECT * FROM @terraces_once WHERE x > 0 AND y > 0) t ON sqrt((p.x - t.x) ** 2 + (p.y - t.y) ** 2) <= 50
WHERE p.x > 0 AND p.y > 0
GROUP BY p.row_no, p.id_local
