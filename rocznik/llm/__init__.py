"""Corpus preparation for language-model training: deduplication, filtering, scanning, scoring and packing."""
