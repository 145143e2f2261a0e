"""Preparing text corpora for language-model training: deduplication, scoring, filtering, archives and packing."""
