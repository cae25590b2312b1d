id_local, id_terraza, fecha, @licence_attributes, @location_attributes, superficie_es, superficie_to, mesas, sillas
