"""Structured Streaming jobs. All of them resume from a checkpoint with exactly-once semantics.

Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the matching module's final output.
"""
