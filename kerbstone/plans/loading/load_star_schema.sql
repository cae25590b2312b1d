SELECT @fact_attributes FROM @pairs(licences)
