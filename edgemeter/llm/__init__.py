"""Preparation of text corpora for training language models, on Spark DataFrames.

Every module holds one operation on a table of documents, conversations or
vectors, and a function of ``(spark, tables)`` that applies it to a folder of
Parquet tables.
"""
