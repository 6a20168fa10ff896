"""Readers for logs and CSV files, and crash-safe writers for tables and score files."""
