"""Operators that prepare text and vectors for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies every operator to the tables of a data folder.
"""
