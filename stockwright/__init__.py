"""Stockwright: supplier, inventory and bill-of-materials analytics with risk models, on Apache Spark."""

__version__ = "0.1.0"
