"""Continuous loads on Structured Streaming."""
