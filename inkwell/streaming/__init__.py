"""Structured Streaming jobs for the edit and update streams."""
