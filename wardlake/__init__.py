"""A clinical lakehouse on PySpark: from raw patient extracts to governed silver and gold tables."""

__version__ = "0.2.0"
