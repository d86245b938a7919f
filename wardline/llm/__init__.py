"""Preparation of text corpora for language-model training.

Each module holds one operation on tables of documents or web pages; ``jobs`` runs
them over a folder of Parquet tables.  Nothing else in the library uses this package.
"""
