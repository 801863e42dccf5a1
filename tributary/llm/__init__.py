"""Preparing text corpora for language models: filters, deduplication, tokens, search and archives."""
