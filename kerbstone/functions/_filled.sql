nullif(@clean($1), '')
