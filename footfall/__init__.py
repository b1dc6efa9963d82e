"""Spark batch and streaming jobs that compute daily active devices from an app's JSON log."""

__version__ = "0.1.0"
