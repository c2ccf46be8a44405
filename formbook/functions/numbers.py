"""Column expressions for handling NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so missing values have a single representation."""
    return F.nanvl(value, F.lit(None))
