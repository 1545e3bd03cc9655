"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` applies them to the landed tables ``documents``, ``benchmark``,
``labels``, ``embeddings`` and ``pages``.
"""
