"""Customer analytics: value, order history, lifecycle and entity resolution."""
