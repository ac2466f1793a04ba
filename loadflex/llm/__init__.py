"""Operators that prepare text corpora for language-model training, and the jobs that run them.

Each module holds one operator with a general interface over DataFrames, and a job of
``(spark, tables_dir)`` that applies it to the table ``documents``.
"""
