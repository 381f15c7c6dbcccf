"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a job ``(spark, base_dir)``
that applies it to the landed ``documents`` table.
"""
