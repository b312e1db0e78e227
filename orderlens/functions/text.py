"""String helpers for landed CSV text: trimming and industry lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of ids and names: spaces, tabs, line breaks.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_spaces(col: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the text is null or holds only white space."""
    return F.coalesce(strip_spaces(col) == F.lit(""), F.lit(True))


def split_industries(col: Column) -> Column:
    """Split industry text at every ';' exactly as written.

    Items keep their spaces and blanks; null and '' give ['']. Joining the list
    with ';' gives back the text.
    """
    return F.split(F.coalesce(col, F.lit("")), ";", -1)


def clean_industries(col: Column) -> Column:
    """Split at ';', trim items, drop empty ones and repeats (first occurrence wins).

    Case and Unicode form are kept, so 'Food' and 'food' stay different.
    """
    items = F.transform(split_industries(col), strip_spaces)
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))
