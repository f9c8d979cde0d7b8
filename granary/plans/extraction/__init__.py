"""Extraction jobs for files, databases, document stores and APIs."""
