"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a folder. Columns are named by arguments, other columns of the input
are ignored or carried through unchanged, and a null text counts as empty.
"""
