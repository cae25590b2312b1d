SELECT x.* @suffixed(x), y.* EXCLUDE (id_local) @suffixed(y)
FROM terraces x
JOIN licences y ON x.id_local IS NOT DISTINCT FROM y.id_local
