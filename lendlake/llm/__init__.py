"""Corpus preparation for language model training: archives, filters, deduplication, tokenization.

This package is separate from the lending library, which never imports it.
"""
