"""Analyses of customers: segments, rankings, statements, activity and duplicates."""
