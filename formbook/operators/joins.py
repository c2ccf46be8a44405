"""A many-to-one join that handles key skew by salting.

Adaptive query execution also splits skewed joins, but not joins against an aggregate or inside a cached plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.ranges import KeyRanges
from formbook.sources.tables import estimate_size_bytes

_SALT_COL = "_salt"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    like: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table that has at most one row per join key.

    Spark broadcasts the table if it is within the session's threshold. Otherwise, skewed keys are detected
    by sampling and salted on the ``spread_by`` column, and only their lookup rows are replicated. If ``rows``
    is expensive to compute, pass a cheaper DataFrame with the same keys as ``like`` to sample instead.
    Broadcasts are collected on the driver, so disable ``broadcast`` for repeated joins against growing tables.
    """
    keys_df = rows if like is None else like
    ranges = (
        KeyRanges(keys, [])
        if broadcast and _fits_broadcast(table)
        else KeyRanges.sample(keys_df, keys, [])
    )
    if not broadcast:
        table = table.hint("merge")
    if not ranges.cuts:
        return rows.join(table, list(keys), "left")
    num_salts = ranges.blocks_of_key()
    salted_df = rows.withColumn(_SALT_COL, F.pmod(F.hash(spread_by), num_salts))
    replicated_df = table.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], "left").drop(_SALT_COL)


def _fits_broadcast(table: DataFrame) -> bool:
    """Whether the optimizer's size for the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold_bytes = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold_bytes
