"""Student-progress analytics and credit forecasting on Apache Spark."""

__version__ = "0.1.0"
