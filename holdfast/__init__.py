"""Customer analytics and retention for marketplace order data, built on Apache Spark."""

__version__ = "0.1.0"
