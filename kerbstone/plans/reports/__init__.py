"""Reports on terraces, licences and books."""
