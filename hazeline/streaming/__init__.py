"""Streaming jobs that consume an input table and incrementally update stored results."""
