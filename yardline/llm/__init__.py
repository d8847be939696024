"""Corpus operators for preparing language-model training data.

Every module holds one operator with its own general interface, and the query
that applies it to a whole ``documents`` or ``embeddings`` table.
"""
