"""Preparation of text and embedding collections for language-model training.

Each module holds one operator on DataFrames and the report that runs it over
the ``documents``, ``pages`` or ``embeddings`` table of a data folder.
"""
