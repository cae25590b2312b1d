@build_fact_table
