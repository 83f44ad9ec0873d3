"""Structured Streaming forms of the route pipeline."""
