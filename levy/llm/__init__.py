"""Preparation of text for language-model training: cleaning, deduplication, mixing, encoding."""
