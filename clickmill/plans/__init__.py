"""Batch jobs and reports. Each ``*_sql`` module is the DuckDB SQL reference used to test the matching module."""
