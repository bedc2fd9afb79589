"""Preparing text corpora for training language models.

Each module holds one operation on DataFrames; ``jobs`` applies them to the tables of a folder.
"""
