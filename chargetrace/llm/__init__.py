"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory of tables.
"""
