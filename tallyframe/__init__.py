"""Indicator analytics on Spark: from raw health reports to facts, queries, scores and alerts."""

__version__ = "0.1.0"
