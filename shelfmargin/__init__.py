"""Spark jobs for retail vendor and brand performance analytics."""

__version__ = "0.1.0"
