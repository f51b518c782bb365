"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to stored tables. Nothing else in the library imports this package.
"""
