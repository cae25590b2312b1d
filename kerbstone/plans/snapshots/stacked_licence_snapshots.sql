SELECT * FROM licences UNION ALL BY NAME SELECT * FROM licences_next
