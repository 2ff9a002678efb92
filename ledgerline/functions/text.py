"""Text cleaning expressions used by the staging layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_trim(col: str | Column) -> Column:
    """Remove the space character at both ends; tabs and other white space stay."""
    return F.trim(_c(col))


def trim_lower(col: str | Column) -> Column:
    return F.lower(space_trim(col))


def trim_upper(col: str | Column) -> Column:
    return F.upper(space_trim(col))


def blank_to_null(col: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(space_trim(col), F.lit(""))
