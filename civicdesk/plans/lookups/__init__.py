"""Lookup (dimension) tables that normalise repeated values in the requests table."""
