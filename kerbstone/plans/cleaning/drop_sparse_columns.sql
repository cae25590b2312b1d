WITH measured AS @premises_without_nan
SELECT * REPLACE (replace(dataset, 'measured', 'premises') AS dataset), 2 * n_filled >= n_rows AS kept
FROM (@fill_counts(terraces) UNION ALL @fill_counts(measured) UNION ALL @fill_counts(licences)
      UNION ALL @fill_counts(books))
