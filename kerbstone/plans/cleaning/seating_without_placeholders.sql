SELECT row_no, nullif(nullif(mesas_es, 0), -1) AS mesas_es, nullif(nullif(sillas_es, 0), -1) AS sillas_es FROM terraces
