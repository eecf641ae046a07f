"""Corpus preparation for language-model training: filtering, deduplication, tokens, packing, chat and search."""
