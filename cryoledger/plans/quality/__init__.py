"""Data quality checks across independently maintained sources."""
