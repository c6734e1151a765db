"""Operators that turn a raw text corpus into training data.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Shared conventions:

- Operators that add columns overwrite input columns of the same name and preserve the rest.
  Operators that return a new table ignore any extra input columns.
- Empty input produces empty output.
- Rows with a null ID are scored normally but have no label.
- Invalid UTF-8 bytes are decoded as U+FFFD.
"""
