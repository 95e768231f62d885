"""Preparing text corpora for language-model training: tokenizing, scanning for
licences, archiving pages, language and quality decisions, near-duplicates, mixing
sources and exact vector search."""
