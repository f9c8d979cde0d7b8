"""Sinks for tables, exports and reports that keep jobs safe to interrupt or rerun."""
