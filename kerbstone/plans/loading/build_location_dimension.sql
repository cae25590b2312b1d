SELECT DISTINCT id_ubicacion, @location_attributes FROM @keyed_pairs
