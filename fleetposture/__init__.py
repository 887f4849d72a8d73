"""Device-compliance records and fleet analytics on PySpark."""

__version__ = "0.1.0"
