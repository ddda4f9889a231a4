"""Debugging extracts that isolate individual load steps, for tracing missing or incorrect rows."""
