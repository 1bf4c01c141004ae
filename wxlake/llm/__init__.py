"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages, and a job of
``(spark, root)`` that applies it to the whole table under ``root``.
"""
