"""Preparing text corpora for language-model training: cleaning, de-duplication, scoring and packing of documents."""
