count(*) AS n_rows, coalesce(sum(list_sum(is_empty)), 0)::BIGINT AS n_empty
FROM (SELECT list_value(*COLUMNS(*)) AS is_empty FROM (SELECT (coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT FROM (@$1)))
