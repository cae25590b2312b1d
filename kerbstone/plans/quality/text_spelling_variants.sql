SELECT column_name, @clean(spelling) AS cleaned_value, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
       first(spelling ORDER BY n DESC, spelling) AS top_spelling
FROM (SELECT column_name, spelling, count(*) AS n
      FROM (SELECT * EXCLUDE (row_no, id_local, num_edificio, aforo) FROM licences)
      UNPIVOT (spelling FOR column_name IN (COLUMNS(*)))
      GROUP BY ALL)
GROUP BY 1, 2
HAVING count(*) > 1
