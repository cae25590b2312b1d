WITH cells AS (
    SELECT 'terraces' AS dataset, row_no, column_name, amount
    FROM (SELECT * REPLACE (@read_coordinates) FROM terraces)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (id_terraza, id_local, num_edificio, coordenada_x_local,
                           coordenada_y_local, cod_postal, mesas_es, sillas_es, mesas_ra, sillas_ra))
    UNION ALL
    SELECT 'licences', row_no, column_name, amount
    FROM (SELECT * REPLACE (@read_coordinates) FROM licences)
    UNPIVOT INCLUDE NULLS (amount
                           FOR column_name IN (id_local, num_edificio, coordenada_x_local, coordenada_y_local, aforo))
    UNION ALL
    SELECT 'books', row_no, 'page_count', page_count FROM books
)
SELECT dataset, row_no, column_name, @scaled(amount) AS scaled
FROM cells
JOIN (@drop_sparse_columns) USING (dataset, column_name)
WHERE kept
