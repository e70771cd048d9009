"""Reusable DataFrame operators that are independent of the bank's tables."""
