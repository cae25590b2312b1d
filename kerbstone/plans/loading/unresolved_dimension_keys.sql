WITH members AS MATERIALIZED (
    SELECT terrace_row_no, licence_row_no, id_local, is_new, fecha, struct_pack(@licence_attributes) AS licence,
           struct_pack(@location_attributes) AS place
    FROM (SELECT *, false AS is_new FROM @pairs(licences) UNION ALL SELECT *, true FROM @pairs(licences_next))
)
SELECT terrace_row_no, licence_row_no, id_local,
       bool_and(is_new) OVER (PARTITION BY fecha) AS missing_date,
       bool_and(is_new) OVER (PARTITION BY licence) AS missing_licence,
       bool_and(is_new) OVER (PARTITION BY place) AS missing_location
FROM members
QUALIFY missing_date OR missing_licence OR missing_location
