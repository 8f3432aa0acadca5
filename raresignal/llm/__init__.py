"""Preparation of text corpora for language-model training: duplicates, scoring, filtering, mixing."""
