"""Readers and writers for tables, file directories and job outputs."""
