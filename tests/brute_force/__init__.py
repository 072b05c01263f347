"""Brute-force reference implementations of the jobs that cannot be expressed in SQL.

They are written in plain Python and do not use any code from the library under test.
"""
