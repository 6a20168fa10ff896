"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Column names are passed as arguments. Other columns pass through unchanged regardless of name, except that
  an output column overwrites an input column of the same name.
- IDs may be null or duplicated. When the smallest ID is selected, nulls sort last.
- Empty input produces an empty result with the usual schema.
"""
