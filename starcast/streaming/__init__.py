"""Structured Streaming jobs that incrementally update features, predictions and error metrics."""
