"""Encode match events as log messages, and decode them without failing the job on invalid payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formbook.functions.records import evaluate_once
from formbook.functions.text import is_blank, parse_iso_date
from formbook.functions.times import utc_midnight
from formbook.schemas import MATCH_EVENTS_SCHEMA, MESSAGE_LOG_SCHEMA, build_schema
from formbook.sources import payloads
from formbook.sources.payloads import FIELDS

_FIELD_TYPES = {
    field: MATCH_EVENTS_SCHEMA[name].dataType for name, field in FIELDS.items()
}
_PAYLOAD_SCHEMA = build_schema(**_FIELD_TYPES | {"matchDate": StringType()})


def encode_events(
    events: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Encode events as messages keyed by home team, omitting null fields and retaining ``passthrough_columns``.

    The match date is used as the send time, which makes encoding deterministic.
    """
    fields = F.struct(*(F.col(name).alias(field) for name, field in FIELDS.items()))
    return events.select(
        "seq",
        F.col("home_team").alias("msg_key"),
        F.to_json(fields, {"ignoreNullFields": "true"}).alias("payload"),
        utc_midnight("match_date").alias("sent_at"),
        *passthrough_columns,
    )


def with_event_columns(messages: DataFrame) -> DataFrame:
    """Add the payload's fields as typed event columns, without validating the payload."""
    return _typed(_with_payload_fields(messages))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message of a batch or streaming DataFrame into an event or a rejection ``reason``.

    Split the result with :func:`get_valid_events` and :func:`dead_letters`.
    """
    payload = F.col("payload")
    validation_error = F.when(is_blank(payload), payloads.EMPTY).otherwise(
        payloads.get_validation_error(payload)
    )
    reason = F.coalesce(
        "reason", F.when(F.col("match_date").isNull(), payloads.BAD_DATE)
    )
    validated = _typed(
        _with_payload_fields(messages).withColumn(
            "reason", evaluate_once(validation_error)
        )
    ).withColumn("reason", reason)
    # Retain the raw message only for dead letters, since it would double the size of every event.
    raw_columns = {
        name: F.when(F.col("reason").isNotNull(), F.col(name))
        for name in MESSAGE_LOG_SCHEMA.names[1:]
    }
    return validated.withColumns(raw_columns)


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the valid match events from decoded messages."""
    return decoded.filter(F.col("reason").isNull()).select(*MATCH_EVENTS_SCHEMA.names)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection reason, unchanged so they can be fixed and replayed."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_LOG_SCHEMA.names, "reason"
    )


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    parsed = F.from_json("payload", _PAYLOAD_SCHEMA, payloads.STRICT_JSON_OPTIONS)
    return messages.select("*", F.inline_outer(F.array(parsed)).alias(*FIELDS))


def _typed(df: DataFrame) -> DataFrame:
    return df.withColumn("match_date", parse_iso_date(F.col("match_date"))).fillna(
        0, ["season"]
    )
