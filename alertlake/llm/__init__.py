"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames, and the query
that applies it to the tables of a data folder.
"""
