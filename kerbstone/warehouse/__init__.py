"""Star schema for terrace licences, stored in Parquet tables or a relational database."""
