"""Operators that turn a web corpus into training data for language models.

Input DataFrames have an integer ``doc_id`` column and a ``text`` column. All operators treat null
text as empty, return an empty result for empty input, and ignore extra columns regardless of
name. The ``without_*`` functions filter documents and pass the extra columns through.
"""
