"""Preparing text corpora for language-model training: quality, sharding, duplicates,
leaked test passages, secrets, tokens, conversations and vector search."""
