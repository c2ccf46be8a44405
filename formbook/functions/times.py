"""Date and timestamp conversions, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_text(instant: Column | str) -> Column:
    """An instant to the second as ISO 8601 text, such as ``2021-03-09T00:00:00Z``."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(_SECONDS_PER_DAY))
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    time_text = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in time_parts)
    )
    return F.concat(utc_date(instant).cast("string"), F.lit("T"), time_text, F.lit("Z"))
