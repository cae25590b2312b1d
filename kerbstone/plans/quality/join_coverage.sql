SELECT CASE WHEN l = 0 THEN 'terrace_only' WHEN t = 0 THEN 'licence_only' WHEN t = 1 AND l = 1 THEN 'one_to_one'
            WHEN t = 1 THEN 'one_to_many' WHEN l = 1 THEN 'many_to_one' ELSE 'many_to_many' END AS shape,
       count(*) AS n_keys, sum(t)::BIGINT AS n_terraces, sum(l)::BIGINT AS n_licences, sum(t * l)::BIGINT AS n_pairs,
       max(t * l)::BIGINT AS max_pairs
FROM (SELECT sum(t) AS t, sum(l) AS l
      FROM (SELECT id_local, 1 AS t, 0 AS l FROM @prepared_terraces
            UNION ALL SELECT id_local, 0, 1 FROM @kept_licences(licences))
      GROUP BY id_local)
GROUP BY 1
