"""Data sources and sinks: topics, landed tables, result tables and models."""
