SELECT row_number() OVER (ORDER BY fecha NULLS FIRST) AS id_fecha, * FROM (@load_dim_date)
