SELECT DISTINCT @location_attributes FROM @pairs(licences)
