"""Data quality checks for the feeds, the history key, matching and the history tables."""
