"""Spark analytics for mobile subscriber location and service usage, computed from raw network logs."""

__version__ = "0.1.0"
