"""Server-fleet telemetry on Spark: ingestion, validation, windows, incidents and reports."""

__version__ = "0.1.0"
