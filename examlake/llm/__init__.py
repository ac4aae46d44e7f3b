"""Operators that turn raw documents, web pages and chat logs into training data for language models.

Documents are rows with ``doc_id`` and ``text``, plus ``source`` for source mixing. Null text is
treated as empty. Nothing outside this package depends on it.
"""
