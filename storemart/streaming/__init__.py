"""Structured Streaming jobs for till extracts arriving as files."""
