"""Corpus preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Other
columns are never read, regardless of name, and filters pass them through unchanged. Null text is
treated as empty, null ids are preserved like any other id, and empty input gives an empty result.
"""
