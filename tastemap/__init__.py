"""Spark jobs that generate product recommendations from purchase events."""

__version__ = "0.1.0"
