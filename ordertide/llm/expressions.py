"""Small column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as characters and inside a character class.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_CLASS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    plain = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, f"[{BLANK_CLASS}]+"))
