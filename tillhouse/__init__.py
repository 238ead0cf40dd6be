"""Load, validate and analyse a web shop's event log with Spark."""

__version__ = "0.1.0"
