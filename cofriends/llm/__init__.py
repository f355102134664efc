"""Operators for preparing language-model training data: filters, deduplication, search, scoring, packing."""
