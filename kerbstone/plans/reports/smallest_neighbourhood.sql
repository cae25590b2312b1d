SELECT * FROM (@area_by_neighbourhood) ORDER BY round(superficie_to, 4), desc_barrio_local LIMIT 1
