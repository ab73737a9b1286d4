"""Reelhouse loads a movie catalogue from CSV deliveries into a queryable warehouse using Spark."""

__version__ = "0.1.0"
