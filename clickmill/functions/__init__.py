"""Column expressions: calendar fields, keys, statistics and compact types."""
