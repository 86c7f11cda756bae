"""Readers and writers for tables, delivered files and published results."""
