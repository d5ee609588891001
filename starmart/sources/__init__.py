"""Readers for Parquet tables, input files, databases and the catalog."""
