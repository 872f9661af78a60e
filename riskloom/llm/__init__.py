"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``jobs`` holds the ready-made
jobs ``(spark, data_dir) -> DataFrame`` over the corpus tables.  Nothing
outside this package depends on it.
"""
