"""Operators for preparing language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame,
and the job that applies it to the tables stored under a folder.
"""
