"""Readers for CSV, JSON, Parquet, Avro and spreadsheet source files."""
