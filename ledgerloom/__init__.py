"""Payment analytics on PySpark: cleaning, a star schema, customer marts, risk and reports."""

__version__ = "0.1.0"
