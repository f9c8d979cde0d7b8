"""Building a single customer view from heterogeneous and duplicate records."""
