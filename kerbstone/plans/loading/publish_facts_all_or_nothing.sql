WITH counts AS (
    SELECT (SELECT count(*) FROM @pairs(licences)) AS n_base, (SELECT count(*) FROM @pairs(licences_next)) AS n_next,
           (SELECT count(*) FROM (@unresolved_dimension_keys)) AS n_bad
)
SELECT 'base' AS batch_name, n_base AS n_pairs, 0::BIGINT AS n_unresolved, true AS published, n_base AS facts_after
FROM counts
UNION ALL
SELECT 'next', n_next, n_bad, n_bad = 0, n_base + CASE WHEN n_bad = 0 THEN n_next ELSE 0 END FROM counts
