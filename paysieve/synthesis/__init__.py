"""Generate synthetic data at any scale and inject known anomalies to test data quality checks."""
