WITH earlier AS @identified_licences(licences),
     later AS @identified_licences(licences_next),
     merged AS (
         SELECT l.*, CASE WHEN e.row_no IS NULL THEN 'inserted'
                          WHEN (e.rotulo, e.kind, e.status, e.decided)
                               IS DISTINCT FROM (l.rotulo, l.kind, l.status, l.decided) THEN 'updated'
                          ELSE 'unchanged' END AS outcome
         FROM later l LEFT JOIN earlier e USING (id_local, ref_licencia)
         UNION ALL
         SELECT *, 'retained' FROM earlier ANTI JOIN later USING (id_local, ref_licencia)
     )
SELECT id_local, ref_licencia, rotulo, kind AS desc_tipo_licencia, status AS desc_tipo_situacion_licencia,
       decided AS fecha_dec_lic, outcome
FROM merged
