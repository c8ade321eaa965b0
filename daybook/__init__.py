"""Daybook: a replayable, quality-gated order warehouse on Apache Spark."""

__version__ = "0.1.0"
