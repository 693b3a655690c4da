"""Operators that prepare text corpora for training: quality, duplicates, personal data, tokens, packing."""
