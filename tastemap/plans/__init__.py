"""Batch jobs that apply operators to stored tables.

Each ``*_sql`` module holds the DuckDB reference queries that the tests compare the matching module against.
"""
