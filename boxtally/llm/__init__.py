"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- A document table requires the columns `doc_id` and `text`. Null text is treated as empty.
- IDs may be duplicated or null. Unless documented otherwise, each input row produces one output
  row, so duplicate rows are preserved and an empty table produces an empty result.
- Extra columns are never read, regardless of their names. Filters pass them through.
- Texts are processed in full. Task memory scales with the longest text, not with table size.
"""
