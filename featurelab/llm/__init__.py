"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and beside it the job
that applies it to the tables of a data folder. Nothing else in the library imports this package.

Texts travel to Python as Arrow columns; :mod:`featurelab.llm.text` hashes words and byte strings
of a whole batch at once.
"""
