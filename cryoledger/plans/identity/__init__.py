"""Identity resolution: determine which patient ids belong to the same person."""
