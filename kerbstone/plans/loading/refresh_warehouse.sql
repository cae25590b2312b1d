SELECT *, 1 AS load_run FROM (@load_star_schema)
UNION ALL
SELECT *, 2 FROM (SELECT @fact_attributes FROM @pairs(licences_next) EXCEPT ALL @load_star_schema)
