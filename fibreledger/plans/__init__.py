"""Jobs that load and maintain the history tables."""
