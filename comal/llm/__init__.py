"""Preparation of text corpora for training: tokenising, filtering, joining
near copies, screening, packing, and vector search.

Operators take DataFrames and column names, select only the columns they
need (other columns never clash with theirs) and return the documented
columns. ``queries`` applies them to whole tables."""
