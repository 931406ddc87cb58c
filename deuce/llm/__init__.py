"""Operators that prepare text and vectors for training language models.

Every operator takes DataFrames and column names, and returns a DataFrame; it
reads whole texts, keeps every row, and leaves other columns out of its work,
so extra columns never clash.  ``queries`` applies each operator to the
``documents``, ``embeddings`` and ``pages`` tables of a folder.
"""
