"""Preparation of text corpora for language-model training.

Cleaning, deduplication, search and packing of documents, web pages and
vectors. Nothing else in the library depends on this subpackage.
"""
