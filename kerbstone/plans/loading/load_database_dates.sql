@load_dim_date
