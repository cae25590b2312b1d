ref_licencia, desc_tipo_licencia, desc_tipo_situacion_licencia
