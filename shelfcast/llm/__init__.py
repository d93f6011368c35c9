"""Prepare text corpora for training language models: filter, deduplicate, clean, format and mix them."""
