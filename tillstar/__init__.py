"""Build a validated star schema and reports from raw retail extracts with Spark."""

__version__ = "0.1.0"
