"""Structured Streaming jobs that incrementally update tables as images and log records arrive."""
