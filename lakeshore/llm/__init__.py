"""Operators that prepare text corpora, pages and embeddings for training."""
