"""Helpers for encoding listings as named feature terms for linear models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_attribute(column: str) -> Column:
    """Trim and lowercase an attribute, since sellers format values inconsistently."""
    return F.lower(F.trim(column))


def term(prefix: str, *parts: Column) -> Column:
    """Build a pipe-delimited feature name from `prefix` and `parts`."""
    return F.concat_ws("|", F.lit(prefix), *parts)
