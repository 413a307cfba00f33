"""Spark jobs that load daily event and customer feeds from landing zone JSON files into curated tables."""

__version__ = "0.1.0"
