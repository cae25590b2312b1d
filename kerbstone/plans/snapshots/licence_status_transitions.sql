SELECT *, n_licences / sum(n_licences) OVER (PARTITION BY old_status) AS share_of_old
FROM (SELECT CASE WHEN l.row_no IS NULL THEN 'old_only' WHEN e.row_no IS NULL THEN 'new_only'
               ELSE 'both' END AS presence,
             e.status AS old_status, l.status AS new_status, count(*) AS n_licences
      FROM @identified_licences(licences) e
      FULL JOIN @identified_licences(licences_next) l USING (id_local, ref_licencia)
      GROUP BY ALL)
