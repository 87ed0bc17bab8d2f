"""Operational reports on the run log and the file store."""
