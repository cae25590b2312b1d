SELECT * REPLACE (@as_integer(id_terraza), @as_integer(id_local), @as_integer(num_edificio), @as_integer(cod_postal),
                  @as_integer(mesas_es), @as_integer(sillas_es))
FROM (SELECT file_name, line_no, @field(id_terraza), @field(id_local), @site_fields, @field(cod_postal),
             @field(desc_nombre), @field(desc_situacion_terraza), @field(desc_periodo_terraza),
             @field(desc_ubicacion_terraza), @field(superficie_es), @field(mesas_es), @field(sillas_es)
      FROM @records
      WHERE file_family = 'Terrazas')
WHERE @integer_or_missing(id_terraza) AND @integer_or_missing(id_local) AND @integer_or_missing(num_edificio)
  AND @integer_or_missing(cod_postal) AND @integer_or_missing(mesas_es) AND @integer_or_missing(sillas_es)
