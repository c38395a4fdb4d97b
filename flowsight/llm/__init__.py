"""Preparing text corpora for model training: filters, deduplication, sharding and packing."""
