SELECT dataset, n_rows, count(*) FILTER (NOT kept) AS columns_dropped,
       n_rows * count(*) FILTER (NOT kept) AS cells_dropped
FROM (@drop_sparse_columns)
GROUP BY dataset, n_rows
