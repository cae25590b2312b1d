"""Entity resolution jobs for premises, licences and addresses."""
