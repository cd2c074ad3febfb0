"""Stored table definitions and their incremental update functions.

Each update takes a :class:`~hazeline.sources.store.Store` and a batch, and is run through
``Store.apply``. Updates are shared by scheduled and streaming jobs and never drop late-arriving rows.
"""
