SELECT desc_barrio, row_number() OVER (PARTITION BY desc_barrio ORDER BY area DESC, id_terraza)::INT AS place,
       id_terraza, area AS superficie_es, area / sum(area) OVER (PARTITION BY desc_barrio) AS area_share
FROM (SELECT *, @filled(desc_barrio_local) AS desc_barrio FROM @terraces_once)
WHERE area > 0 AND desc_barrio IS NOT NULL
QUALIFY place <= 3
