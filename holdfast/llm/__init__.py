"""Prepare text for language-model training, from web archives to packed token sequences.

A *documents* table has an integer `doc_id` and a `text` column; a *pages* table has an integer `page_id`, `url` and
`html`. All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Input text is never truncated.
- Null IDs are preserved and sort last.
- Extra columns are never read, regardless of name. The `drop_*` filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Operators may scan their input more than once, so pass materialized tables.

Nothing else in Holdfast imports this package. It requires the `tokenizers`, `xxhash` and `zstandard` libraries.
"""
