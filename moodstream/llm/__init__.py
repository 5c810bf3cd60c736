"""Preparing text corpora for training language models: counting, filtering, deduplicating, packing."""
