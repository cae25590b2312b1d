@load_dim_premises
