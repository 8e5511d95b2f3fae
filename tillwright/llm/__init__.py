"""Operators for preparing language-model training data: text, tokens and embeddings."""
