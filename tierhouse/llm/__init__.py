"""Operators that turn a corpus of documents into training data for language models.

All operators read the ``doc_id`` and ``text`` columns and follow these conventions:

- Every row is a document, even if its id is null or duplicated. Null ids sort last.
- Null text is treated as empty, and each text is processed in full. Task memory scales with the
  longest text, never with the partition size.
- Other columns are ignored regardless of name. Operators that filter rows pass them through unchanged.
- Empty input produces empty output.

Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
Nothing else in the library imports this package.
"""
