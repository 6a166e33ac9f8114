"""Structured Streaming form of the ride load."""
