"""Corpus preparation for language model training: scans, filters, deduplication and token output.

Operators take a DataFrame with at least ``doc_id`` and ``text`` and return a DataFrame. They read
only the columns they require, so extra input columns never collide with internal ones. Nothing
else in the library imports this package.
"""
