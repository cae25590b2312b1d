SELECT DISTINCT id_licencia, @licence_attributes FROM @keyed_pairs
