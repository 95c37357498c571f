"""Tokenising a log line the way the combined-format parser reads it.

A line is split on the space character only and empty pieces are dropped, so runs
of spaces act as one separator while tabs, quotes and brackets do not separate or
group anything. A token past the end reads as missing (NULL), never as an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(value: Column | str) -> Column:
    """``array_remove(split(value, ' '), '')``: the space-separated, non-empty pieces."""
    col = F.col(value) if isinstance(value, str) else value
    return F.array_remove(F.split(col, " "), "")


def token(tokens: Column, i: int) -> Column:
    """Token ``i`` (from 0), NULL when the line has fewer tokens."""
    return F.get(tokens, i)


def bounded_unsigned(tok: Column, max_value: int) -> Column:
    """``tok`` as a BIGINT when it is all ASCII digits and at most ``max_value``, else NULL.

    Leading zeros are allowed; signs, spaces, tabs and a trailing carriage return are
    not. The check runs before any cast, so no input can raise under ANSI mode.
    """
    number = F.when(tok.rlike(rf"^0*[0-9]{{1,{len(str(max_value))}}}\z"), tok.try_cast("bigint"))
    return F.when(number <= F.lit(max_value), number)


def url_path(url: Column | str) -> Column:
    """A URL or URI up to its first ``?`` or ``#``, otherwise as written."""
    return F.regexp_extract(url, r"^([^?#]*)", 1)
