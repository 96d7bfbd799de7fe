"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general interface (DataFrames in, DataFrame
out) and the job that applies it to the ``documents`` table of a folder.
"""
