"""Exact decision trees, stored as node tables.

A node is identified by its ``node_path``: 'T' for the root, followed by L or R for each branch taken. Sorting by
path gives a depth-first traversal, left before right. A leaf is a node whose ``feature`` is null.
"""
