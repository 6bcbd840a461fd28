"""Text and embedding preprocessing for language model training: filtering, deduplication, scoring and packing.

Nothing else in the library imports this package.
"""
