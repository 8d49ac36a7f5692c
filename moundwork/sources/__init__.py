"""Readers and writers for tables, CSV files, web pages and snapshot files."""
