"""Readers: CSV extracts and lookups, Parquet tables and the scored log."""
