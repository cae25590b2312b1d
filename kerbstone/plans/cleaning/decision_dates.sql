SELECT row_no, fecha_dec_lic, @date(fecha_dec_lic) AS fecha FROM licences
