SELECT terrace_row_no, licence_row_no, id_licencia, id_ubicacion FROM @keyed_pairs
