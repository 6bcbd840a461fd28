"""Readers and writers for the tables, files and databases used by the jobs."""
