"""Operators that prepare a corpus of documents for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
``documents`` table of a data folder. Nothing else in the library imports this
subpackage.
"""
