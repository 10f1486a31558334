"""Movie rating analytics on Apache Spark: ingestion, reports, streaming, graph scores and models."""

__version__ = "0.1.0"
