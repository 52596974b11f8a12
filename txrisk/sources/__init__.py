"""Readers and writers for tables, logs and small documents."""
