"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters.  ``queries`` applies them to whole tables.
"""
