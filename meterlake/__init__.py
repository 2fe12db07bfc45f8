"""Smart-meter ingest, rollups, forecasts, anomalies and outages on Apache Spark."""

__version__ = "0.2.0"
