"""Prepare text corpora for language model training. No other part of the library depends on it."""
