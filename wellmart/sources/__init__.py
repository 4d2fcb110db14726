"""Data I/O: CSV files, catalog tables and views, upserts and scratch storage."""
