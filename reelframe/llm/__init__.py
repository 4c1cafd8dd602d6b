"""Operators that prepare a text corpus for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame.  The
jobs at the end of each module apply an operator to the ``documents`` table.
"""
