CASE WHEN regexp_full_match($1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix($1, '0000')
     THEN try_strptime($1, '%d/%m/%Y')::DATE END
