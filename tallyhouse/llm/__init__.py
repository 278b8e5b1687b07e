"""Operators that turn raw pages and documents into training data for language models.

Each takes a DataFrame with a ``text`` column and, where a row identifier is needed, an integer ``doc_id``.
Functions named ``with_...`` preserve the input rows and columns and add new columns, overwriting any with the same
name. ``jobs`` applies the operators to stored tables. Nothing else in the library depends on this package.
"""
