"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or embeddings; ``jobs``
applies the operators to the tables of one folder.
"""
