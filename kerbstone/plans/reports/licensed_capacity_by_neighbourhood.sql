SELECT @clean(desc_barrio_local) AS desc_barrio, granted.id_local IS NOT NULL AS licensed, count(*) AS n_terraces,
       coalesce(sum(area) FILTER (area > 0), 0) AS superficie_es,
       coalesce(sum(mesas_es) FILTER (mesas_es > 0), 0)::BIGINT AS mesas,
       coalesce(sum(sillas_es) FILTER (sillas_es > 0), 0)::BIGINT AS sillas
FROM @terraces_once t
LEFT JOIN (SELECT DISTINCT id_local FROM licences WHERE @clean(desc_tipo_situacion_licencia) = 'concedida') granted
       ON t.id_local = granted.id_local
GROUP BY 1, 2
