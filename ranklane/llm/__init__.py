"""Operators for preparing text corpora for language-model training, each a function from DataFrames to a DataFrame."""
