"""Serialize feature updates as JSON push messages for a feature server."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.records import make_struct
from formbook.functions.times import utc_text
from formbook.schemas import TEAM_STATS_SCHEMA

# The push source name and the feature stores it should update.
PUSH_SOURCE = "team_stats_push_source"
PUSH_TARGET = "online_and_offline"


def build_push_payload(source: str = PUSH_SOURCE, target: str = PUSH_TARGET) -> Column:
    """Serialize a row of team totals as a push message containing a single-row, column-oriented table."""
    columns = {name: F.col(name) for name in TEAM_STATS_SCHEMA.names}
    columns["event_timestamp"] = utc_text("event_timestamp")
    table = make_struct(**{name: F.array(column) for name, column in columns.items()})
    return F.to_json(make_struct(push_source_name=source, df=table, to=target))
