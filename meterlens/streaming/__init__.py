"""Structured Streaming jobs over the invoice feed."""
