"""Operators that prepare text corpora, vectors and web pages for model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame out)
and a job ``(spark, base_dir)`` that applies it to a whole table.
"""
