WITH terraces AS MATERIALIZED (SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, *
                               FROM (@ingest_terraces_csv)),
     licences AS MATERIALIZED (SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, *
                               FROM (@ingest_licences_csv))
SELECT 'prepare_terraces' AS job_name, count(*) AS n_rows FROM @prepared_terraces
UNION ALL SELECT 'dedup_licences', count(*) FROM @kept_licences(licences)
UNION ALL SELECT 'clean_books', count(*) FROM (@ingest_books_jsonl)
UNION ALL SELECT 'log_scale_premises', count(*) FROM (@ingest_premises_csv)
UNION ALL SELECT 'integrate_licences_terraces', count(*) FROM @pairs(licences)
UNION ALL SELECT 'area_by_neighbourhood', count(*) FROM (@area_by_neighbourhood)
UNION ALL SELECT 'load_dim_date', count(*) FROM (@load_dim_date)
UNION ALL SELECT 'load_dim_licence', count(*) FROM (@load_dim_licence)
UNION ALL SELECT 'load_dim_location', count(*) FROM (@load_dim_location)
UNION ALL SELECT 'load_dim_terrace', count(*) FROM (@load_dim_terrace)
UNION ALL SELECT 'load_dim_premises', count(*) FROM (@load_dim_premises)
UNION ALL SELECT 'load_star_schema', count(*) FROM (@load_star_schema)
