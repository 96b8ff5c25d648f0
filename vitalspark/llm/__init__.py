"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames and a short job that applies it to
a folder of tables.  Nothing outside this package depends on it.
"""
