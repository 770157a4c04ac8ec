"""Service request data sources: Parquet tables, CSV pages and a paginated remote API."""
