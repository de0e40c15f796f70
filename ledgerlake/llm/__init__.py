"""Operators that prepare training corpora: near-duplicate search over texts,
lines and vectors, nearest neighbours, repeated passages, toxicity and URL
filters, tokenising and sequence packing."""
