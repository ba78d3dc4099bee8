"""Analyses across the silver tables: invoice checks, sourcing, stock and budget ledgers, and hierarchies."""
