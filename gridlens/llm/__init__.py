"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:
``exact_dedup``, ``simhash``, ``substrings``, ``line_dedup``, ``quality``,
``url_filter``, ``surrogates``, ``backoff``, ``token_counts``, ``alignment``,
``mixing``, ``packing`` and ``negatives``.
``queries`` applies them to the tables of a data folder.

Shared rules: a null text counts as empty, columns that an operator does not
name are ignored whatever they are called, and an empty table gives an empty
result with the same columns.
"""
