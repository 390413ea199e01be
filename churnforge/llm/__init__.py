"""Operators for preparing text corpora and embeddings to train language models."""
