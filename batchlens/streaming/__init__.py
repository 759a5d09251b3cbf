"""Structured Streaming jobs that keep the stage table, its views and the catalog current."""
