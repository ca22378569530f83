"""Cupel builds validated Bronze, Silver and Gold tables from retail event streams on Spark."""

__version__ = "0.1.0"
