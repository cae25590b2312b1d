SELECT id_local, sum(t)::BIGINT AS n_terrace_rows, sum(1 - t)::BIGINT AS n_licence_rows,
       EXISTS (SELECT 1 FROM premises_next later WHERE later.id_local = named.id_local) AS arrived_later
FROM (SELECT id_local, 1 AS t FROM terraces UNION ALL SELECT id_local, 0 FROM licences) named
ANTI JOIN premises USING (id_local)
WHERE id_local IS NOT NULL
GROUP BY id_local
