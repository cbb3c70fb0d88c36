"""Operators that turn a table of documents into training data for language models.

A document table has the columns `doc_id` (bigint) and `text`, and some operators also read `source`. Every operator
treats null text as empty, processes full texts of any length, and returns an empty result for empty input.
Other columns are never read, regardless of their names. Nothing else in Rollcall depends on this package.
"""
