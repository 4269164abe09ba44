"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator, and `jobs` applies them to the tables in an input
directory. Nothing else in the library depends on this package.
"""
