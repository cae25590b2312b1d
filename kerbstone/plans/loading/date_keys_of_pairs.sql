SELECT terrace_row_no, licence_row_no, id_fecha FROM @keyed_pairs
