"""Operators that prepare text corpora for language-model training.

Each module is one operator with a general interface over DataFrames;
``jobs`` applies them to whole tables and returns one row per document.
Nothing outside this subpackage depends on it.
"""
