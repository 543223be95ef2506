"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and beside it
the table-level job of (spark, data folder) that applies it to a whole table.
Nothing else in the library imports this subpackage.
"""
