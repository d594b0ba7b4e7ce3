"""Structured Streaming jobs over the website-visit topic."""
