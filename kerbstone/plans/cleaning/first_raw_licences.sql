SELECT * FROM licences QUALIFY row_number() OVER (PARTITION BY id_local, ref_licencia, rotulo ORDER BY row_no) = 1
