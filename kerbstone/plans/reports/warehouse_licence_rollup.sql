SELECT (3 - grouping(desc_distrito) - grouping(desc_barrio) - grouping(anio))::INT AS grain,
       desc_distrito, desc_barrio, anio,
       count(*) AS n_facts, count(DISTINCT id_terraza) AS n_terraces, count(DISTINCT ref_licencia) AS n_references
FROM (SELECT *, year(fecha)::INT AS anio FROM @pairs(licences))
GROUP BY ROLLUP (desc_distrito, desc_barrio, anio)
HAVING count(*) > 0
