"""Sketch-based approximations for aggregates that need a large shuffle to compute exactly."""
