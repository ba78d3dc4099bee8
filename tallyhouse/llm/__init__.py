"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

A corpus is a DataFrame with `doc_id` and `text` columns. All operators follow the same rules:

- Every row is treated as a document, including duplicate rows and rows with null or non-unique ids.
- Null text is treated as an empty string, and empty input produces empty output.
- Other columns pass through, unless a documented output column of the same name overwrites them.
"""
