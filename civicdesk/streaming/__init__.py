"""Structured Streaming versions of the load and of the live reports.

Late data is always accepted, so there are no watermarks. Job results are independent of arrival
order, duplicate rows and micro-batch boundaries.
"""
