"""Data quality jobs for validating, scoring and profiling tables."""
