"""Corpus preparation for language-model training: cleaning, dedup, scoring and mixing."""
