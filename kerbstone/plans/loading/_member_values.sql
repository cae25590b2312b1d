(SELECT row_no, @date(fecha_dec_lic) AS fecha, @spelt(ref_licencia) AS ref_licencia,
        @spelt(desc_tipo_licencia) AS desc_tipo_licencia,
        @spelt(desc_tipo_situacion_licencia) AS desc_tipo_situacion_licencia
 FROM $1)
