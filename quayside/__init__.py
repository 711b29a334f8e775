"""Quayside: load landed file feeds into a typed, partitioned ODS with Spark and validate the results."""

__version__ = "0.1.0"
