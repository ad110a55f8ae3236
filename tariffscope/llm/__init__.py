"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` holds
the thin queries that apply them to a folder of tables.
"""
