SELECT DISTINCT @licence_attributes FROM @pairs(licences)
