"""Operators that prepare text for language-model training: scoring, filtering, search and deduplication."""
