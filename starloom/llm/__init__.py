"""Preparation of text corpora for language models: deduplication, filtering, scoring, encoding and packing.

Operators read documents from the columns ``doc_id`` (an integer) and ``text``. Nothing else in the
library depends on this package.
"""
