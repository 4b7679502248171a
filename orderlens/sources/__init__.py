"""Readers and writers for Parquet tables, CSV files, report exports and relational databases."""
