"""Readers and writers: Parquet tables, CSV folders and raw manifest CSV lines."""
