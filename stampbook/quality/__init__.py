"""Data quality checks for sources and marts. Violations are returned as rows, never raised as exceptions."""
