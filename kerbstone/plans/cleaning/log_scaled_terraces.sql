SELECT * REPLACE (@scaled(id_terraza) AS id_terraza, @scaled(id_local) AS id_local,
                  @scaled(num_edificio) AS num_edificio,
                  @scaled(cod_postal) AS cod_postal, @scaled(mesas_es) AS mesas_es, @scaled(sillas_es) AS sillas_es,
                  @scaled(mesas_ra) AS mesas_ra, @scaled(sillas_ra) AS sillas_ra)
FROM terraces
