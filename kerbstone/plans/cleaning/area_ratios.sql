SELECT row_no, id_terraza, superficie_to, ratio_superficie_id FROM @prepared_terraces
