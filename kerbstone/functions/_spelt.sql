coalesce(@clean($1), 'nan')
