SELECT count(*) AS n_rows, (SELECT count(*) FROM (@first_raw_licences)) AS n_kept,
       count(*) - (SELECT count(*) FROM (@first_raw_licences)) AS n_duplicates
FROM licences
