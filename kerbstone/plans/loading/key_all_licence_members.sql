SELECT DISTINCT dense_rank() OVER (ORDER BY @licence_attributes) AS id_licencia, @licence_attributes
FROM @member_values(licences)
