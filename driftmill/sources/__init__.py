"""Readers and writers for source tables, CSV files, JSON feeds, databases and the job warehouse."""
