"""Jobs that load and refresh the star schema."""
