"""Readers for stored tables, text files, JSON responses, databases and file listings."""
