"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function of DataFrames that works on whole
texts, adds or removes columns and rows as its docstring says, and leaves the
other columns alone.  ``queries`` applies them to the tables of a folder.
"""
