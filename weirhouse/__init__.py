"""Batch and streaming lakehouse jobs for Apache Spark, and the reusable operators they are built from."""

__version__ = "0.1.0"
