"""Preparation of text corpora for language-model training: deduplication,
filtering, classification, tokenization and chat formatting on Spark."""
