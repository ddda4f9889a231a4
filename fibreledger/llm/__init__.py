"""Operators that prepare a text corpus for training language models.

Each operator's docstring lists its required input columns, usually an integer ``doc_id`` and a ``text``. Other
columns pass through unchanged, unless an output column of the same name overwrites them. Empty input produces an
empty result with the same output schema.
"""
