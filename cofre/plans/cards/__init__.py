"""Analyses of card payments."""
