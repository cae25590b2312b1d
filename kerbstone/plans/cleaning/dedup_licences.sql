SELECT row_no, id_local, @licence_attributes, fecha_dec_lic, @site_columns FROM @kept_licences(licences)
