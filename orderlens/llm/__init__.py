"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operation on a table of documents, pages or vectors;
``jobs`` applies them to a folder of tables.
"""
