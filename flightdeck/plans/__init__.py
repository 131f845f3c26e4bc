"""Runnable queries and jobs over a folder of flight tables."""
