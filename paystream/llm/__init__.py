"""Operators that turn raw web text into language-model training data.

Each module holds one operator: a function from DataFrames to DataFrames, and
a job of ``(spark, tables_dir)`` that applies it to the ``documents`` (or
``pages``) table. Nothing outside this subpackage imports it.
"""
