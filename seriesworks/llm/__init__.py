"""Preparation of text corpora for language-model training: duplicates, quality, language, secrets, tokens."""
