(SELECT * REPLACE (@date(fecha_dec_lic) AS fecha_dec_lic, @read_coordinates)
 FROM $1
 WHERE fecha_dec_lic IS NULL OR @date(fecha_dec_lic) IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY id_local, ref_licencia, rotulo ORDER BY row_no) = 1)
