"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns one; `jobs` binds them to the
standard tables of a source folder.
"""
