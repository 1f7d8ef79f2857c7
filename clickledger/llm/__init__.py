"""Preparation of text, page and embedding tables for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies each one to the
tables of a folder.  Columns an operator does not name pass through it untouched where it
returns its input's rows, and are ignored where it returns a table of its own.
"""
