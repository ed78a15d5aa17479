"""Structured Streaming jobs for the live headline feed and the quote stream."""
