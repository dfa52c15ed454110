"""Models trained on the cleaned data, using Spark ML or sufficient statistics."""
