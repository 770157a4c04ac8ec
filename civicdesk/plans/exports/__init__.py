"""File exports for downstream consumers."""
