"""Text preparation for language model training: extraction, filtering, deduplication and mixing.

Each module defines one operator that transforms DataFrames into a DataFrame, and `plans` binds the
operators to the tables in a data folder. Nothing else in the library depends on this package.
"""
