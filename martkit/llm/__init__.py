"""Operators for preparing language-model training data, one module each.

Every operator takes and returns DataFrames and names its columns through
arguments.  ``queries`` applies them to the corpus tables.
"""
