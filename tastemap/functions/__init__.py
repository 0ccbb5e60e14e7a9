"""Column expressions for JSON records, purchase timestamps and vector arithmetic."""
