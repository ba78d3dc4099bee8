"""Data quality: raw extract audits, column profiling and cross-table checks."""
