"""Data quality checks for source data and stored records."""
