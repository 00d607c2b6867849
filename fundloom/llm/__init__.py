"""Operators that prepare web pages and documents as training data for language models.

Each takes and returns DataFrames. ``queries`` applies them to stored tables, and README.md in this
directory describes the algorithms and how they scale.
"""
