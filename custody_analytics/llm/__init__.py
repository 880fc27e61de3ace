"""Preparation of text and vector data for training language models.

Each module holds one operator on DataFrames and a ready-to-run query over the stored tables. Nothing
else in the library imports this package.
"""
