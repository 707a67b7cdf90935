"""Preparing text corpora for language-model training: filter, deduplicate, score, encode, pack and shard documents.

Every operator takes a DataFrame of documents and the names of its id and text
columns, and returns a DataFrame keyed by the id. ``jobs`` applies each operator
to the ``documents`` table of a data folder.
"""
