SELECT *, sum(n_licences) OVER (PARTITION BY desc_tipo_licencia ORDER BY month_start
                                RANGE INTERVAL 11 MONTHS PRECEDING)::BIGINT AS n_last_12
FROM (SELECT @clean(desc_tipo_licencia) AS desc_tipo_licencia, date_trunc('month', fecha_dec_lic)::DATE AS month_start,
             count(*) AS n_licences, count(*) FILTER (@clean(desc_tipo_situacion_licencia) = 'denegada') AS n_refused
      FROM @kept_licences(licences)
      WHERE fecha_dec_lic <> DATE '1900-01-01'
      GROUP BY 1, 2)
