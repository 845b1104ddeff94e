"""Slow, row-by-row reference implementations of the jobs that cannot be expressed in SQL.

They share no code with the library.
"""
