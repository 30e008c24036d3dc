"""Preparing text for language-model training: filtering, deduplication, privacy and mixing.

Each module holds one operator that takes and returns DataFrames, and a query
that applies it to the stored tables.  Nothing outside this package imports it.
"""
