"""Prepare a text corpus for training language models: filter, deduplicate, count and pack.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and handle edge cases
consistently:

- Extra columns are ignored regardless of name, and empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated.
- Row-level operators (licenses, quality, toxicity, token counts) return one row per input row,
  regardless of its ID.
- All other operators use `doc_id` as the key. They drop rows with a null ID and deduplicate rows
  that share an ID, keeping the lexicographically greatest text.
"""
