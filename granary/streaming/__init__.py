"""Streaming jobs that update tables incrementally and handle late, duplicate and out-of-order records."""
