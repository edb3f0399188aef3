"""Operators for preparing LLM training data from a text corpus, and for vector search.

Nothing else in the library imports this package. See ``README.md`` in this directory for usage.
"""
