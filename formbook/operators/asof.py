"""Point-in-time join, implemented as a union and a single sort to avoid a quadratic range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.ranges import KeyRanges
from formbook.operators.windows import running_max, with_windows_over_ranges

_HISTORY_ROW_COL = "_version"
_IS_REQUEST_COL = "_is_request"
_COPY_COL = "_copy"


def as_of_join(
    requests_df: DataFrame,
    history_df: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    request_id: Sequence[str],
    matched_time: str = "feature_timestamp",
) -> DataFrame:
    """Join each request to the ``values`` of the latest history row for its key at or before its ``time``.

    Returns exactly one row per request, with nulls if there is no match. All values come from the same
    history row, whose timestamp is returned as ``matched_time``. Timestamp ties are broken by the greatest
    values, compared in the given order with nulls lowest. The ``request_id`` columns allow any number of
    requests with the same key and timestamp to be distributed across tasks.
    """
    versions_df = history_df.dropna(subset=[*keys, time]).select(
        *keys,
        time,
        F.lit(False).alias(_IS_REQUEST_COL),
        F.struct(F.col(time).alias(matched_time), *values).alias(_HISTORY_ROW_COL),
    )
    # A unique ID lets block boundaries fall between history rows with the same timestamp. The prefix aggregates
    # omit the ID, so they place all tied rows before the boundary, which is safe for a running maximum.
    versions_with_id_df = versions_df.withColumn(
        _COPY_COL, F.monotonically_increasing_id()
    )
    timeline_df = requests_df.withColumn(_IS_REQUEST_COL, F.lit(True)).unionByName(
        versions_with_id_df, allowMissingColumns=True
    )
    contributing_df = timeline_df.limit(0).unionByName(
        versions_df, allowMissingColumns=True
    )
    ranges = KeyRanges.sample(
        timeline_df, keys, [time, _IS_REQUEST_COL, *request_id, _COPY_COL]
    )
    filled_df = with_windows_over_ranges(
        timeline_df,
        ranges,
        {_HISTORY_ROW_COL: running_max(F.col(_HISTORY_ROW_COL))},
        contributing_df,
    )
    return filled_df.filter(_IS_REQUEST_COL).select(
        *requests_df.columns, f"{_HISTORY_ROW_COL}.*"
    )
