"""Read-only data quality checks. Each returns its results as a DataFrame."""
