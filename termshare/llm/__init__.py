"""Operators that turn crawled text into training data.

Nothing outside this package imports it.  Each module holds one operator and
states the method, its parameters and what happens to null, empty and
repeated rows; ``queries`` applies the operators to whole tables.
"""
