"""Structured Streaming jobs over the swipe log."""
