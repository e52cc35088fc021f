"""Jobs that prepare text corpora for training language models.

Every module holds one operator: a function from DataFrames to DataFrames that
keeps the caller's columns. ``queries`` applies the operators to a folder of
tables. Nothing else in the library imports this package.
"""
