@load_dim_terrace
