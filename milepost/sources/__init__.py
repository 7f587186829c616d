"""Readers and writers for Parquet tables, CSV folders, raw text lines and persisted state."""
