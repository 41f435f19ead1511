"""Readers of landed data and sinks for published tables."""
