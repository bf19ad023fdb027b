"""Movie-rating analytics on Apache Spark, from raw deliveries to dashboards and models."""

__version__ = "0.1.0"
