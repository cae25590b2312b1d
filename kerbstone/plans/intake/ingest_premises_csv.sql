SELECT * REPLACE (@as_integer(id_local), @as_integer(num_edificio), @as_integer(seccion_censal), @as_integer(planta))
FROM (SELECT file_name, line_no, @field(id_local), @site_fields, @field(desc_tipo_acceso), @field(seccion_censal),
             @field(planta), @field(fachada_m)
      FROM @records
      WHERE file_family = 'Locales')
WHERE @integer_or_missing(id_local) AND @integer_or_missing(num_edificio) AND @integer_or_missing(seccion_censal)
  AND @integer_or_missing(planta)
