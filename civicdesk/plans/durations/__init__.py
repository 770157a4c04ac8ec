"""Time-to-close analysis of requests."""
