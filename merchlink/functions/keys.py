"""Key expressions: blocking keys for sorted neighbourhood and place-search strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchlink.functions.text import blank, col_


def prefix_part(c: str | Column, length: int) -> Column:
    """One key part: the value (NULL as ''), lower-cased, cut or right-padded with 'x'.

    Nothing is trimmed, so leading spaces count.  ``rpad`` both pads and cuts, and
    counts characters, so a part is always ``length`` characters long.
    """
    if length < 1:
        raise ValueError("key part length must be at least 1")
    return F.rpad(F.lower(blank(c)), length, "x")


def blocking_key(parts: Sequence[tuple[str, int]]) -> Column:
    """Concatenate the parts of a key spec ``[(column, length), ...]`` with no separator."""
    if not parts:
        raise ValueError("a blocking key needs at least one (column, length) part")
    return F.concat(*[prefix_part(c, n) for c, n in parts])


def search_string(fields: Sequence[Column]) -> Column:
    """A place-search string: fields joined by '+', empty ones kept, whitespace runs as '+'."""
    return F.regexp_replace(F.concat_ws("+", *fields), r"\s+", "+")


__all__ = ["blocking_key", "prefix_part", "search_string", "col_"]
