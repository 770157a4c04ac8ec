"""Storage layer: scratch tables, atomically published tables and the request store."""
