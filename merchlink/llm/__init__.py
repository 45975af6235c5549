"""Preparing text corpora for language models: cleaning, labelling, deduplication, mixing and sharding."""
