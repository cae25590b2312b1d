CASE WHEN $1 > -1 AND $1 <> 0 AND NOT isnan($1::DOUBLE) THEN ln(1 + $1::DOUBLE) END
