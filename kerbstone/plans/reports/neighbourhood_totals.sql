@area_by_neighbourhood
