SELECT '$1' AS dataset, column_name, CASE WHEN cell.type = 'VARCHAR' THEN 'text' ELSE 'numeric' END AS kind,
       CASE WHEN cell.type <> 'DOUBLE' OR cell.spelling NOT LIKE '%nan' THEN cell.spelling END AS spelling
FROM (SELECT {type: typeof(COLUMNS(* EXCLUDE (row_no))), spelling: COLUMNS(* EXCLUDE (row_no))::VARCHAR} FROM $1)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
