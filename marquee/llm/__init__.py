"""Operators for preparing text corpora and conversations as language-model training data."""
