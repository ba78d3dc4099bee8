"""Table declarations, storage and build orchestration."""
