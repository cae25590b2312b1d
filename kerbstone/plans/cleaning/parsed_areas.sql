SELECT row_no, superficie_es FROM @prepared_terraces
