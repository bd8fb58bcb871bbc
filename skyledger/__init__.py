"""Satellite fleet telemetry on Apache Spark: ingestion, validation, deduplication, reporting and machine learning."""

__version__ = "0.1.0"
