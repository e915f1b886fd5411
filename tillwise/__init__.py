"""Batch and streaming analytics for shop transactions, built on PySpark."""

__version__ = "0.1.0"
