"""Structured Streaming jobs: landing raw feeds and continuous event tables."""
