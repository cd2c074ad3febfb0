"""Corpus preparation for language model training: scoring, filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package.
"""
