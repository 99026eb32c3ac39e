"""Structured Streaming jobs over invoice-line files as they land."""
