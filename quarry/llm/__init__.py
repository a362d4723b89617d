"""Operators that prepare text corpora and embeddings for model training.

Every module holds one operator on DataFrames plus a ``run_*`` function that
reads the stored tables ``<base_dir>/<table>.parquet`` and applies the operator
to the whole table.
"""
