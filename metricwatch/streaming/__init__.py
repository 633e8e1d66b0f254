"""Structured Streaming detectors and jobs."""
