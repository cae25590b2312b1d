SELECT time_bucket(INTERVAL 15 MINUTES, landed_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (id_local IS NULL OR ref_licencia IS NULL) AS n_missing_key,
       count(fecha_dec_lic) - count(@date(fecha_dec_lic)) AS n_bad_date,
       count(*) FILTER (coordenada_x_local IS NOT NULL AND @number(coordenada_x_local) IS NULL
                        OR coordenada_y_local IS NOT NULL AND @number(coordenada_y_local) IS NULL) AS n_bad_coordinates
FROM licences_next
GROUP BY 1
