"""Jobs that merge snapshots and track changes between them."""
