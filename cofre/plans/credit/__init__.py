"""Analyses of the loan book."""
