"""Operators that prepare large text collections for training language models.

Each module is one operator over a table of documents: what it removes,
scores or repeats is described in its docstring. ``jobs`` runs them over a
folder of tables.
"""
