"""Operators for preparing text corpora for language-model training.

Each module holds one operator with an interface of its own (DataFrames in, DataFrames
out); `jobs` applies the operators with production parameters to a folder of tables.
Nothing else in the library imports this subpackage.
"""
