"""Loads, audits and analyses a city's service requests on Apache Spark."""

__version__ = "0.1.0"
