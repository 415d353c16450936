"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove ordinary spaces (U+0020) at both ends; tabs and no-break spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def clean_lower(c: Column | str) -> Column:
    """Strip ordinary spaces, then lower-case (Unicode-aware)."""
    return F.lower(strip_spaces(c))


def lower(c: Column | str) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def upper(c: Column | str) -> Column:
    return F.upper(F.col(c) if isinstance(c, str) else c)
