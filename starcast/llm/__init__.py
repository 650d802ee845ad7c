"""Preparing text corpora for language models: identify, deduplicate, scrub, tokenize and pack.

Nothing else in the library imports this subpackage.
"""
