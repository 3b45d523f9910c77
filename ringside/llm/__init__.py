"""Preparing text for language-model training: scoring, deduplication, mixing, tokenising, sharding and search."""
