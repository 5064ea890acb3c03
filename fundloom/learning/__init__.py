"""Machine learning jobs that help staff prioritize transactions for review."""
