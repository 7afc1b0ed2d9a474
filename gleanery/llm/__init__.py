"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Row-wise operators append their columns to the input, overwriting any with the same name. Other
  operators read only the specified columns and return IDs and results.
- Empty input produces an empty result with the usual schema.
"""
