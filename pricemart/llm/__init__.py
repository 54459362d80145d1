"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite any
input columns with the same names and preserve all others.
"""
