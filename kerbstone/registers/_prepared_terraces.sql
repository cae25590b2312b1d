(SELECT *, 2 * superficie_es AS superficie_to, 2 * superficie_es / nullif(id_terraza, 0) AS ratio_superficie_id
 FROM (SELECT * REPLACE (@number(superficie_es) AS superficie_es, @read_coordinates)
       FROM terraces
       WHERE superficie_es IS NULL OR @number(superficie_es) IS NOT NULL))
