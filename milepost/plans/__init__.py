"""Batch jobs for file ingestion, cleaning, incremental table updates and report publishing."""
