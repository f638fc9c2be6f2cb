"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Null text is treated as an empty string, and every text is processed in full, without truncation.
- Row-wise operators return every input row, including duplicates, with their output columns
  appended. An input column with the same name as an output column is replaced.
- Empty input produces an empty DataFrame with the usual output schema.
- Results are deterministic and independent of row order and partitioning.
"""
