"""Structured Streaming jobs over the feed and message tables."""
