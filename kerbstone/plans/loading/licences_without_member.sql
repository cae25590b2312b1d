SELECT DISTINCT licence_row_no, id_local, @licence_attributes
FROM @pairs(licences_next) later
ANTI JOIN (@load_dim_licence) known USING (@licence_attributes)
