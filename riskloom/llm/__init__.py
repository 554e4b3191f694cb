"""Operators that prepare training data for language models. Nothing else in the library depends on them.

The text operators take a DataFrame with a bigint ``doc_id`` and a string ``text``, and follow these conventions:

- Null text is treated as empty.
- Ids may be null or duplicated. Every input row is a separate document, and null ids sort last.
- Other columns are never read. An added column overwrites any existing column of the same name.
- Empty input produces an empty result with the usual schema.
"""
