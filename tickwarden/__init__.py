"""Quality control, storage and serving of intraday market data on Apache Spark."""

__version__ = "0.1.0"
