"""Preparing text for language-model training: duplicates, mixing, tokens, privacy."""
