"""Dashboard datasets and recurring reports, built only from gold marts and silver tables."""
