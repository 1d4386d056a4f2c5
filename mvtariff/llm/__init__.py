"""Operators that prepare a text corpus for training language models.

Each module holds one operator; :mod:`mvtariff.llm.jobs` applies them to the
tables of a folder.  Unless a module says otherwise, a missing text counts as
an empty one, columns that an operator does not name are ignored or passed
through unchanged, and an empty table gives an empty result.
"""
