"""Operators that clean, score, deduplicate, mix and pack text corpora for language-model training."""
