"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame, and ``jobs`` applies them to stored tables.
Nothing else in the library depends on this package. All operators follow these conventions:

- Only the specified columns are read, so other columns may have any name.
- Texts are never truncated on input. Ids are integers, and ties are broken by the smallest id.
- Empty input produces an empty result with the usual output schema.
- Reused data is materialized in the shared directory first, so results survive executor loss.
"""
