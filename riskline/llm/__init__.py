"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` applies
them to ``documents.parquet`` of a folder of tables.
"""
