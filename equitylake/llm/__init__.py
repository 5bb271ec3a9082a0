"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function; ``jobs``
applies them to the landed tables. Columns are picked by name first, so extra
columns never clash with the ones an operator adds.
"""
