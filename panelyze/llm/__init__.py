"""Operators for preparing language-model training data from tables of documents.

Every operator takes DataFrames and returns a DataFrame. Nothing else in the
library imports this package.
"""
