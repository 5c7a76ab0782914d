"""Data quality checks and column profiles."""
