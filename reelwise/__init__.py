"""Movie rating analytics, ingestion and recommendations on Apache Spark."""

__version__ = "0.1.0"
