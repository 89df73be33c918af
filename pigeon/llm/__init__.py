"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, below it, the
ready-made query over the stored tables.  Nothing else in the library imports
this package.
"""
