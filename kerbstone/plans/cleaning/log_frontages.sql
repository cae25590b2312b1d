SELECT row_no, CASE WHEN fachada_m > -1 THEN ln(1 + fachada_m) END AS log_fachada_m FROM @premises_without_nan
