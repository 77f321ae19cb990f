"""Operators that turn a raw text corpus into training data for language models.

Input documents must have ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
