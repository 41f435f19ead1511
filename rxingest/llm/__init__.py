"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator.  Operators take and return DataFrames; the
functions ending in ``_query`` apply one to the tables of a folder.
"""
