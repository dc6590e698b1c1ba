"""Declared schemas, readers of the collection tables, drop validation and snapshot storage."""
