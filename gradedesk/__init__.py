"""Spark jobs that load, validate, maintain and summarize student scores and support appeals."""

__version__ = "0.1.0"
