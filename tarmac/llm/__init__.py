"""Preparation of language-model training data: scoring, deduplication, filtering, packing."""
