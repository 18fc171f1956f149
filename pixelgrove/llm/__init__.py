"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` (bigint) and a ``text``. Unless documented otherwise, an operator:

- returns one row per input row, including duplicates, and no rows for an empty table;
- preserves the other input columns, except that an added column overwrites one of the same name;
- treats null text as an empty string, and processes every text without truncation.

Nothing else in the library imports this package.
"""
