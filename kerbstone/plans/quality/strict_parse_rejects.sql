SELECT *, column_name NOT LIKE 'coordenada%' AS fatal
FROM (SELECT 'terraces' AS dataset, row_no, column_name, raw_value
      FROM terraces UNPIVOT (raw_value FOR column_name IN (superficie_es, coordenada_x_local, coordenada_y_local))
      UNION ALL
      SELECT 'premises', row_no, column_name, raw_value
      FROM premises UNPIVOT (raw_value FOR column_name IN (coordenada_x_local, coordenada_y_local))
      UNION ALL
      SELECT 'licences', row_no, column_name, raw_value
      FROM licences UNPIVOT (raw_value FOR column_name IN (fecha_dec_lic, coordenada_x_local, coordenada_y_local)))
WHERE CASE WHEN column_name = 'fecha_dec_lic' THEN @date(raw_value) IS NULL ELSE @number(raw_value) IS NULL END
