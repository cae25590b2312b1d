(SELECT *
 FROM (SELECT row_no, id_local, @filled(ref_licencia) AS ref_licencia, @clean(rotulo) AS rotulo,
              @clean(desc_tipo_licencia) AS kind, @clean(desc_tipo_situacion_licencia) AS status,
              @date(fecha_dec_lic) AS decided
       FROM $1)
 WHERE id_local IS NOT NULL AND ref_licencia IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY id_local, ref_licencia ORDER BY row_no) = 1)
