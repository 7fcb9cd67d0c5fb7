"""Prepare a text corpus for training a language model: filter, deduplicate, decontaminate, format and tokenise it.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An input column
  with the same name as an output column is replaced.
- Empty input produces an empty result with the usual schema.
"""
