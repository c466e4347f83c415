"""Road-safety analytics on Spark: accidents, hourly weather and the risk around night markets."""

__version__ = "0.1.0"
