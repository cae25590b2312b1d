SELECT DISTINCT * EXCLUDE (row_no, source_file, landed_at) FROM (@stacked_licence_snapshots)
