"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame (or
to files). :mod:`touchline.llm.queries` applies them to a folder of tables.
"""
