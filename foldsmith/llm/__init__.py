"""Operators that turn a raw corpus into training data: filtering, deduplication, search, mixing and tokenisation.

Per-document operators add columns to their input, overwrite columns with the same names and pass all others
through. Operators that compare rows read only the specified columns and return one row per integer id:
rows with a null id are dropped, and only the greatest row is kept when ids are duplicated.
"""
