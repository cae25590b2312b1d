SELECT 'max' AS extreme, * FROM (@largest_neighbourhood) UNION ALL SELECT 'min', * FROM (@smallest_neighbourhood)
