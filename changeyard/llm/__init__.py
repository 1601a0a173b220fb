"""Operators for preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame with the named
columns; ``jobs`` applies the operators to the corpus tables of a folder.
Operators read only the columns they name, so further columns, also ones
whose names clash with an operator's outputs, do not disturb them.
"""
