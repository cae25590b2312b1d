fields[list_position(names, '$1')] AS $1
