"""Taxi demand analytics on Spark: trip exploration, per-zone demand modeling and streaming inference."""

__version__ = "0.1.0"
