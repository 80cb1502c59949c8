"""Readers and writers for input tables, landing files, workbooks, SQL endpoints and lakehouse tables."""
