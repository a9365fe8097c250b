"""DataFrame -> DataFrame operators: scope, rollups, history scans, careers, checks."""
