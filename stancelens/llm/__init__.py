"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames with its parameters,
and the query that applies it to a folder of tables. Nothing outside this
subpackage depends on it.
"""
