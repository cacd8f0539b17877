"""Preparing text corpora for language models: filtering, deduplication, tokens and packing.

Every operator takes a DataFrame and returns one.  ``queries`` applies each of
them to the stored tables.
"""
