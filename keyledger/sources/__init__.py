"""Readers of the route topic and the stored tables, always with declared schemas."""
