"""Data quality checks for exports, the raw feed and the store. Checks never modify their input."""
