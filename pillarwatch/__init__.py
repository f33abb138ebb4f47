"""Monthly environmental, social and governance indicators from company news, on Spark."""

__version__ = "0.1.0"
