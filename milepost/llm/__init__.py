"""Text corpus preparation for model training: filtering, deduplication, mixing and tokenisation.

Unless documented otherwise, every operator in this package follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Operators that add columns preserve all input rows, including duplicates, and all input columns.
  An added column overwrites any input column of the same name; no other names are reserved.
- Empty input produces an empty DataFrame with the usual output schema.
- Results do not depend on the order or the partitioning of the input.
"""
