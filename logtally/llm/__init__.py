"""Preparation of language-model training data: cleaning, deduplication and mixing of text."""
