"""Spark jobs that turn periodic snapshots of code repositories into tested, published analytics."""

__version__ = "0.1.0"
