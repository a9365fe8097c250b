"""Incremental versions of the rollups over arriving feed records."""
