"""Departure-delay classification: training rows, features, models and metrics."""
