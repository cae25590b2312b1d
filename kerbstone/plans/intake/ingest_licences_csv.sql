SELECT * REPLACE (@as_integer(id_local), @as_integer(num_edificio))
FROM (SELECT file_name, line_no, @field(id_local), @field(ref_licencia), @field(desc_tipo_licencia),
             @field(desc_tipo_situacion_licencia), @field(fecha_dec_lic), @site_fields
      FROM @records
      WHERE file_family = 'Licencias_Locales')
WHERE @integer_or_missing(id_local) AND @integer_or_missing(num_edificio)
