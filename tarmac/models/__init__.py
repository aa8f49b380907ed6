"""Feature encoding and the random-forest delay model (Spark MLlib)."""

__all__ = [
]
