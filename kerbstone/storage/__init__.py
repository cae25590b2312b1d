"""Storage for job output: Parquet and CSV folders, scratch space and relational databases."""
