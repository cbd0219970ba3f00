"""Targets the load appends to: Parquet folders or a JDBC database."""
