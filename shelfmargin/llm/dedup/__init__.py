"""Exact and near-duplicate detection for documents, passages and embeddings."""
