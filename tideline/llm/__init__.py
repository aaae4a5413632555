"""Operators for preparing language-model training corpora.

Each module holds one operator, which takes DataFrames and returns DataFrames,
and the job that applies it to a folder of Parquet tables.
"""
