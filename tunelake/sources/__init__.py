"""Readers of landed documents and stored tables, and the flattening of nested JSON."""
