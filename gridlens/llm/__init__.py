"""Preparation of text, page and vector collections for language-model training.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to a whole table.  Nothing else in the package imports this one.
"""
