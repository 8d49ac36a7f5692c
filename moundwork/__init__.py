"""Spark jobs for pitcher statistics, strikeout predictions and strikeout betting lines."""

__version__ = "0.1.0"
