"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that return the
corpus preserve its other columns, and an output column replaces any input column of the same name.
"""
