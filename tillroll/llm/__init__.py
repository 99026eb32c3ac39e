"""Preparing text corpora for language-model training.

Every operator takes and returns Spark DataFrames.  Column names are
arguments or follow one table layout: ``doc_id`` (unique id), ``text``,
``lang`` and ``source``.  A null text counts as an empty one everywhere.
"""
