"""Operators that prepare text corpora for language-model training.

``queries`` binds them to the corpus tables. Nothing else in the library
imports this subpackage.
"""
