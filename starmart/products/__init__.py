"""Product analytics: price history, market basket analysis and purchase sequences."""
