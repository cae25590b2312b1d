($1 IS NULL OR @integer($1) IS NOT NULL)
