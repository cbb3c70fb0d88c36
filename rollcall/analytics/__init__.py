"""Read-only reports on the feed and its person records. Each report takes DataFrames and returns a DataFrame."""
