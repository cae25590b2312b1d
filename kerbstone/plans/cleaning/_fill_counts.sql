SELECT '$1' AS dataset, column_name, (SELECT count(*) FROM $1) AS n_rows, n_filled
FROM (SELECT count(COLUMNS(lambda name: name NOT IN ('row_no', 'source_file'))) FROM $1)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))
