"""Readers for tables, landed files, databases, documents and API responses."""
