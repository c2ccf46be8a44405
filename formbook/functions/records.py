"""Helpers for building rows from column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: Column | str | int) -> Column:
    """Build a struct from named columns and literal values."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Use only as a top-level column.

    Spark would otherwise inline the expression into every downstream filter that references the column.
    """
    return F.explode(F.array(expr))
