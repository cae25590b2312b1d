SELECT desc_barrio_local, coalesce(sum(superficie_to), 0) AS superficie_to
FROM @prepared_terraces
WHERE desc_barrio_local IS NOT NULL
GROUP BY desc_barrio_local
