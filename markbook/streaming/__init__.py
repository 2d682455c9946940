"""Structured Streaming jobs over the score submission feed."""
