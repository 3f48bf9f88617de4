"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer `doc_id` and a string `text`; some also
read `lang` and `source`. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each input row is treated as a separate document.
- A null `lang` or `source` is treated as a regular value.
- Empty input produces an empty result with the usual output schema.
- Added columns overwrite input columns of the same name. All other columns are preserved.
"""
