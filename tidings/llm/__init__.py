"""Operators that prepare text corpora for language-model training: tokenising,
filtering, classifying, deduplicating, searching, archiving and packing.

Nothing outside this package imports it.
"""
