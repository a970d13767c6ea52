"""Structured Streaming jobs for continuous loading and live monitoring."""
