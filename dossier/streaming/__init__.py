"""Structured Streaming jobs over folders where feed files land."""
