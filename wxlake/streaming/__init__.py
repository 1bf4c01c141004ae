"""Structured Streaming over the realtime feed of landed current-conditions responses."""
