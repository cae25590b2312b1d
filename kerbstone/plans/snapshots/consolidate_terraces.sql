SELECT DISTINCT * EXCLUDE (row_no, source_file, landed_at, snapshot_month)
FROM (SELECT * FROM terraces UNION ALL BY NAME SELECT * FROM terrace_snapshots)
