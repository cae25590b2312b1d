"""Jobs that inspect source files and ingest them into typed tables."""
