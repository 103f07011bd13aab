"""Operators for preparing language-model training data.

Each module holds one operator and the job that applies it to a whole table.
Nothing outside this subpackage imports it.
"""
