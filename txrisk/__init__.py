"""Card-payment risk analytics on Apache Spark: features, models, decisions and monitoring."""

__version__ = "0.1.0"
