"""Accuracy, drift and data-quality metrics for logged predictions."""
