"""Backlog analysis of unresolved requests."""
