"""The silver layer: raw extracts conformed into typed tables with one row per business record.

Each module contains the DataFrame transformations, validation summary, table definition and rebuild job
for each of its tables.
"""
