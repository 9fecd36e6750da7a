"""Operators for preparing large text corpora as language-model training data.

Every operator is a function from DataFrames to DataFrames with its own
parameters. The ``run_*`` functions apply one operator to a whole table of a
tables folder. Nothing outside this subpackage imports it.
"""
