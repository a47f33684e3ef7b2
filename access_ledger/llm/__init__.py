"""Operators that prepare large text corpora for training language models.

Nothing else in the library imports this package.  Every module works on plain
DataFrames; heavy per-word work runs on Arrow batches with numpy inside Spark tasks.
"""
