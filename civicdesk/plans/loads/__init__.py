"""Initial and incremental loads that keep the store in sync with the source."""
