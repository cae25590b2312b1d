SELECT * EXCLUDE (hora_cierre, superficie_ra, mesas_ra, sillas_ra, observaciones) FROM @prepared_terraces
