"""Shared corpus utilities: task helpers, step materialization and vectorized text access."""
