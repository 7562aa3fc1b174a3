"""Operators that turn a raw corpus into training data for language models.

``filters`` classifies and filters pages and documents, ``dedup`` finds duplicates from document
level down to byte level, and ``tokens`` tokenizes, packs and writes the remaining text. ``base``
contains shared utilities, and ``queries`` applies each operator to a directory of tables.
"""
