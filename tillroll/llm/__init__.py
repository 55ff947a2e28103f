"""Preparing text corpora for language-model training: scoring, cleaning,
de-duplicating, tokenizing and formatting documents at scale."""
