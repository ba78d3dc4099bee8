"""Bronze layer: raw source records stored with declared schemas, one table per record type."""
