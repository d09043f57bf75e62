"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them to
a folder of tables.  Operators take a DataFrame with a ``text`` column, read no
other column unless they say so, and pass the remaining columns through.
"""
