SELECT 'Terrazas_Normalizadas' AS dataset, @published_counts(prepare_terraces)
UNION ALL SELECT 'Licencias_SinDuplicados', @published_counts(dedup_licences)
UNION ALL SELECT 'Books_Limpio', @published_counts(clean_books)
UNION ALL SELECT 'Licencias_Terrazas_Integradas', @published_counts(integrate_licences_terraces)
UNION ALL SELECT 'Superficies_Agregadas', @published_counts(area_by_neighbourhood)
