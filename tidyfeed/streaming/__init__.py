"""Structured Streaming versions of the refresh: landed objects arrive as a file stream."""
