SELECT id_fecha, id_licencia, id_ubicacion, id_local, id_terraza, superficie_es, superficie_to, mesas, sillas
FROM @keyed_pairs
