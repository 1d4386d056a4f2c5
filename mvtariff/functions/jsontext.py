"""Compact JSON text that keeps key order and number spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string, kept whole, or white space between tokens.
_STRING_OR_SPACE = r'(?s)("(?:[^"\\]++|\\.)*+")|[ \t\r\n]+'


def compact_json(text: Column) -> Column:
    """Drop the white space between JSON tokens; strings, key order and numbers stay as written."""
    return F.regexp_replace(text, _STRING_OR_SPACE, "$1")
