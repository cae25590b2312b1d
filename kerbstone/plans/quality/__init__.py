"""Jobs that measure the data quality of the registers before and after a load."""
