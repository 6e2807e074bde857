"""Readers: raw extracts with declared schemas, delivered CSV files, and JDBC targets."""
