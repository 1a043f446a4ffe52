"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. See the README.md in this directory for details of each operator.
"""
