"""Prepare a text corpus for language model training: filtering, deduplication and packing."""
