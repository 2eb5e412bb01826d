"""Tillhouse builds a validated dimensional warehouse from flat retail sales extracts on Spark."""

__version__ = "0.1.0"
