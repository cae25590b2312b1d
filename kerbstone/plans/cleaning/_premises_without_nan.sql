(SELECT * REPLACE (CASE WHEN NOT isnan(fachada_m) THEN fachada_m END AS fachada_m) FROM premises)
