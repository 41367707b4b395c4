"""Load, curate and audit company financial statements on Apache Spark."""

__version__ = "0.1.0"
