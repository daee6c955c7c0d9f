"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text``, and:

- processes every text without truncation, and treats null text as empty;
- produces output for every input row, including duplicates and rows with a null id;
- passes through or ignores other columns, and overwrites any that share an output column's name;
- returns an empty DataFrame with the usual schema for empty input;
- materializes reused intermediates as Parquet under ``spark.checkpoint.dir``, to survive executor
  loss.

See ``README.md`` in this package for each method, its cost and its limitations.
"""
