SELECT 'dim_fecha' AS table_name, count(*) AS n_rows, 1 AS finished_in FROM (@load_dim_date)
UNION ALL SELECT 'dim_licencia', count(*), 1 FROM (@load_dim_licence)
UNION ALL SELECT 'dim_ubicacion', count(*), 1 FROM (@load_dim_location)
UNION ALL SELECT 'dim_terraza', count(*), 1 FROM (@load_dim_terrace)
UNION ALL SELECT 'dim_local', count(*), 1 FROM (@load_dim_premises)
UNION ALL SELECT 'fact_licencias_terrazas', count(*), 1 FROM (@load_star_schema)
