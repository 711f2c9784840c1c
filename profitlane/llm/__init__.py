"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. ``queries`` holds the ready
reports over a folder of tables; every other module holds one operator.
"""
