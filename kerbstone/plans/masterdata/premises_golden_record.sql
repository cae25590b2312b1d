WITH ballots AS (
         SELECT id_local, @filled(rotulo) AS rotulo, @filled(desc_situacion_local) AS status,
                @filled(desc_barrio_local) AS barrio
         FROM (SELECT * FROM premises UNION ALL BY NAME SELECT * FROM terraces UNION ALL BY NAME SELECT * FROM licences)
         WHERE id_local IS NOT NULL
     ),
     counted AS (
         SELECT *, count(rotulo) OVER (PARTITION BY id_local, rotulo) AS for_name,
                count(status) OVER (PARTITION BY id_local, status) AS for_status,
                count(barrio) OVER (PARTITION BY id_local, barrio) AS for_barrio
         FROM ballots
     )
SELECT id_local, first(rotulo ORDER BY for_name DESC, rotulo) AS rotulo,
       first(status ORDER BY for_status DESC, status) AS desc_situacion_local,
       first(barrio ORDER BY for_barrio DESC, barrio) AS desc_barrio_local, count(DISTINCT rotulo) AS n_names,
       count(*) AS n_rows
FROM counted
GROUP BY id_local
