"""Operators that prepare a document corpus for language model training.

No other part of the library imports this package. Unless documented otherwise, documents are rows
with an integer `doc_id` and a `text` column, null text is treated as an empty string, and words
are delimited by ASCII whitespace.
"""
