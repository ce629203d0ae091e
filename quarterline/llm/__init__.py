"""Operators for preparing language-model training text at scale.

Each module holds one operator over a table of documents (or pages).  They
take DataFrames, name the columns they read as parameters and ignore every
other column.
"""
