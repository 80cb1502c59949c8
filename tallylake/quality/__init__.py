"""Data quality checks for keys, structure, drift and row counts. They report findings without modifying data."""
