"""Change data capture and revision-based synchronisation on Apache Spark."""

from tidelog.session import configure, get_session

__all__ = ["configure", "get_session"]
