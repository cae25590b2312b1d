SELECT row_no, superficie_es, superficie_to FROM @prepared_terraces
