"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames; ``queries`` applies them to the corpus tables in a
data directory. Nothing else in the library depends on this package.
"""
