"""Extract, clean, validate and warehouse retail data with Apache Spark."""

from granary.session import get_session

__all__ = ["get_session"]
