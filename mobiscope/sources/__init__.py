"""Readers of the raw feeds and the landing zone, and the table sinks."""
