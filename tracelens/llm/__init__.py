"""Preparation of text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own general
interface, and a job of (spark, root) that applies it to the tables under
``root``. Nothing outside this package depends on it.
"""
