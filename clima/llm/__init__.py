"""Operators for preparing text, page and embedding tables as language-model training data."""
