SELECT DISTINCT * EXCLUDE (row_no, source_file, landed_at)
         REPLACE (CASE WHEN NOT isnan(fachada_m) THEN fachada_m END AS fachada_m)
FROM (SELECT * REPLACE (num_edificio::VARCHAR AS num_edificio) FROM premises
      UNION ALL BY NAME SELECT * FROM premises_next)
