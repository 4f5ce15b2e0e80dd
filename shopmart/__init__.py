"""E-commerce data warehouse on Spark: star schema, data quality tests, reports and maintenance."""

__version__ = "0.1.0"
