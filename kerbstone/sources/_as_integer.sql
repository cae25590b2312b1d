@integer($1) AS $1
