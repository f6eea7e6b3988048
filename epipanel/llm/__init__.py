"""Prepare text corpora for language-model training: scan, filter, deduplicate, mix, tokenise.

This package depends on the library's shared helpers. Nothing else in the library imports it.
"""
