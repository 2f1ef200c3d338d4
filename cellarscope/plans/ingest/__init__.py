"""Ingest API responses into the stored tables and export readings."""
