"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicate rows and rows with a null ID;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces an empty result with the same output schema.
"""
