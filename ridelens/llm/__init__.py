"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` binds the
operators to the tables of a data folder. Nothing else in the library imports
this package.
"""
