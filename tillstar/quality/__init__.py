"""Profiling and data quality jobs for the extracts. None of them writes a table."""
