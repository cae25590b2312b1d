@consolidate_licences
