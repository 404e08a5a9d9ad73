"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` holds ready-made jobs
``(spark, root) -> DataFrame`` over a folder of Parquet tables.
"""
