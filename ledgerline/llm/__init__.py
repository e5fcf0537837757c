"""Operators for preparing large text corpora for training language models.

Nothing else in the library imports this package.
"""
