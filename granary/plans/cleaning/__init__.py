"""Cleaning, repairing and reshaping raw files."""
