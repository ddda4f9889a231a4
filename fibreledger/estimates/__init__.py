"""Sketch-based approximations for aggregates whose exact computation would shuffle every key."""
