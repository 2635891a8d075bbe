"""Spark jobs that turn a feed of weather notifications into observation tables."""

__version__ = "0.1.0"
