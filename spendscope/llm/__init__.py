"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, vectors or
conversations. Operators read only the columns they are told to use and return
their findings keyed by the row's id, or as a column expression, so other
columns of the input never clash with theirs. ``queries`` applies each operator
to the tables of a data folder.
"""
