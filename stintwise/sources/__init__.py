"""Readers and writers for feed files, the table store, CSV files and relational databases."""
