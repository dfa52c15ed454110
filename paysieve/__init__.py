"""Data quality and analytics for peer-to-peer payments, on Apache Spark."""

__version__ = "0.1.0"
