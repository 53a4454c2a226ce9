"""Operators that turn raw text into training data: extract, filter, deduplicate, redact, mix and tokenize.

Every operator is a DataFrame-to-DataFrame transformation that follows these conventions:

- Output columns are appended after the input columns. An input column with the same name as an output column
  is replaced; no other column names are reserved.
- Unless the operator is meant to drop or repeat rows, it returns one row per input row, including duplicates.
  Empty input produces empty output.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library imports this package.
"""
