"""Operators that prepare a text corpus for training language models.

Each module defines a DataFrame operator, followed by the job that applies it to the stored tables.
Operators read only their documented columns, so additional columns can have any name. Nothing else
in the library depends on this package.
"""
