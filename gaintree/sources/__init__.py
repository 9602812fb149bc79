"""Readers and writers for delimited text, Parquet tables, saved models and versioned tables."""
