"""Preparation of text corpora for language-model training: scans, dedup, search, packing."""
