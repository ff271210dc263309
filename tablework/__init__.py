"""Spark jobs that load, merge, audit, report on and export relational tables."""

__version__ = "0.1.0"
