trim(regexp_replace(lower($1), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' ')
