SELECT id_local, change_type,
       coalesce(list(column_name ORDER BY column_name) FILTER (change_type = 'changed'), []) AS changed_columns
FROM (SELECT id_local, column_name,
             CASE WHEN e.row_no IS NULL THEN 'added' WHEN l.row_no IS NULL THEN 'removed'
                  WHEN e.cell IS DISTINCT FROM l.cell THEN 'changed' END AS change_type
      FROM @first_site_cells(premises) e
      FULL JOIN @first_site_cells(premises_next) l USING (id_local, column_name))
WHERE change_type IS NOT NULL
GROUP BY id_local, change_type
