"""Readers for the archive tables and the headed CSV feeds."""
