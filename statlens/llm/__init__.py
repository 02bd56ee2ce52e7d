"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with one row per document. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* duplicate rows are treated as separate documents, and ids may be null or non-unique;
* an empty input produces an empty result with the usual schema;
* when input columns are preserved, an output column overwrites any input column of the same name.

Nothing else in the library imports this package.
"""
