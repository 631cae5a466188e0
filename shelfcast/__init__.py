"""Retail supply analytics on Spark: deliveries, stockouts, demand forecasts and costed actions."""

__version__ = "0.2.0"
