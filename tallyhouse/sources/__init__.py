"""Data sources and sinks: raw extracts, landing zone text files, stored tables and the catalog."""
