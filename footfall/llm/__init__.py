"""Operators that turn web pages and documents into training data for language models.

Operators take and return DataFrames, with column names passed as arguments. :mod:`footfall.llm.queries` applies each
one to a directory of tables. Nothing else in the library depends on this subpackage.
"""
