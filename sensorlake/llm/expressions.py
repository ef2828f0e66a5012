"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda an outer expression is evaluated again for every element;
    a lambda variable is not, so costly arrays are bound to one first.
    """
    return F.transform(F.array(value), body)[0]


def full_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Words: runs of anything but the six ASCII white-space characters."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def n_matching(text: Column, others: str) -> Column:
    """Number of characters left once those matching the class ``others`` are removed."""
    return F.length(F.regexp_replace(text, f"{others}+", ""))
