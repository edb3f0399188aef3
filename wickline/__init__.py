"""Market candle ingestion, analytics and next-close forecasting on Apache Spark."""

__version__ = "0.1.0"
