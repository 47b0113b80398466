"""Spark pipelines for data preparation, training, grading and evaluation on labelled images and token data."""

__version__ = "0.1.0"
