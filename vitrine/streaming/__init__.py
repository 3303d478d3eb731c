"""Structured Streaming jobs over the incremental feeds (purchase history, checkout events, purchases)."""
