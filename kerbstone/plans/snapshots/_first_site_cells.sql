(SELECT * FROM @site_cells($1) WHERE id_local IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY id_local, column_name ORDER BY row_no) = 1)
