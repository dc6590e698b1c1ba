"""Operators that turn crawled pages and documents into a training corpus.

Each module holds one operator; ``jobs`` applies them to the corpus tables
(``documents``, ``pages``, ``benchmark``, ``labels``).
"""
