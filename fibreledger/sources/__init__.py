"""Reading the raw feeds, and storing and publishing result tables."""
