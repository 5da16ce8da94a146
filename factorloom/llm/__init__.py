"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Documents are rows with an integer ``doc_id`` and a
``text`` column. Every operator treats null text as empty and decodes invalid UTF-8 as U+FFFD.
"""
