"""Tokenization, training sequence packing and binary token file I/O."""
