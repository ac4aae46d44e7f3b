"""Spark jobs that ingest raw exam files, passenger lists and a message feed into tables."""

__version__ = "0.1.0"
