"""Filters that select the pages and documents to include in a corpus."""
