"""Data quality checks and cleaning rules for the raw tables."""
