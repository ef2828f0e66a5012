"""File-name expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stem and extension of a file name: the extension is the last dot and what
# follows, provided that dot is not one of the name's leading dots.
_WITH_EXTENSION = r"^(\.*[^.].*)\.[^.]*$"


def is_listed_parquet(name: Column) -> Column:
    """True for a top-level name ending in ``.parquet`` in any letter case.

    Names inside subfolders (containing ``/``) are not part of the landing
    folder's own listing; hidden names starting with ``_`` still count.
    """
    return (~name.contains("/")) & F.lower(name).endswith(".parquet")


def output_name(name: Column, suffix: str = "_transformed.parquet") -> Column:
    """Replace a file name's extension with ``suffix``; append it when there is none."""
    return F.when(
        name.rlike(_WITH_EXTENSION), F.regexp_replace(name, _WITH_EXTENSION, "$1" + suffix)
    ).otherwise(F.concat(name, F.lit(suffix)))
