"""Readers and writers for input tables, report pages, CSV exports and incrementally updated tables."""
