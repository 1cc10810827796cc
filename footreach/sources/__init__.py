"""Data source readers, writers and table storage."""
