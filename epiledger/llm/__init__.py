"""Corpus preparation for language model training: filtering, deduplication and packing.

Operators read the ``doc_id`` and ``text`` columns and return results keyed by ``doc_id``. Other
columns are ignored regardless of name, except by the ``keep_``, ``drop_`` and ``redact``
functions, which pass them through. Null text is treated as an empty string.
"""
