"""Operators that turn a corpus of documents into training data for language models.

A document is a row with at least ``doc_id`` and ``text``. Both are nullable, and duplicate rows are allowed.
Every operator takes and returns DataFrames, and `queries` applies each one to a directory of tables.
Nothing else in the library depends on this package.
"""
