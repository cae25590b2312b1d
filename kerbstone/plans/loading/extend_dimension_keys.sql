SELECT row_number() OVER (ORDER BY load_run, row_no) AS id_licencia, @licence_attributes, load_run
FROM (SELECT *
      FROM (SELECT *, 1 AS load_run FROM @member_values(licences)
            UNION ALL SELECT *, 2 FROM @member_values(licences_next))
      QUALIFY row_number() OVER (PARTITION BY @licence_attributes ORDER BY load_run, row_no) = 1)
