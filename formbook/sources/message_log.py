"""The message log: a folder of Parquet files that only grows, or a topic written ``kafka://host:port/topic``.

Topics need Spark's Kafka connector on the class path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from formbook.schemas import MESSAGE_LOG_SCHEMA, build_schema
from formbook.sources.loads import append_load, read_loads
from formbook.sources.payloads import FIELDS
from formbook.sources.tables import read_stream, repartition_if_needed
from formbook.sources.versions import get_current_folder

MAX_MESSAGES_CONF = "spark.formbook.maxMessagesPerBatch"

_KAFKA_PREFIX = "kafka://"
_PARTITION_BITS = 16
_SEQ_HEADER = "seq"
# Parquet logs store the event id next to the payload, so that a load can identify new events cheaply.
_PUBLISHED_EVENTS_SCHEMA = build_schema(seq=LongType(), event_id=StringType())


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently in the log as a batch."""
    if not location.startswith(_KAFKA_PREFIX):
        messages = spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(
            get_current_folder(spark, location), recursiveFileLookup=True
        )
        return repartition_if_needed(messages, "seq")
    reader = spark.read.format("kafka").options(
        startingOffsets="earliest", includeHeaders=True
    )
    return from_kafka(
        reader.options(**build_kafka_options(location, "subscribe")).load()
    )


def stream_log(spark: SparkSession, location: str) -> DataFrame:
    """Stream messages from the checkpointed position, or from the beginning if there is no checkpoint.

    ``spark.formbook.maxBytesPerBatch`` limits batch size for folders, and ``...maxMessagesPerBatch`` for topics.
    """
    if not location.startswith(_KAFKA_PREFIX):
        return read_stream(spark, location, MESSAGE_LOG_SCHEMA)
    reader = spark.readStream.format("kafka").options(
        startingOffsets="earliest", includeHeaders=True
    )
    if limit := spark.conf.get(MAX_MESSAGES_CONF, None):
        reader = reader.option("maxOffsetsPerTrigger", limit)
    return from_kafka(
        reader.options(**build_kafka_options(location, "subscribe")).load()
    )


def read_published_events(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``seq`` and ``event_id`` of every published message."""
    if not location.startswith(_KAFKA_PREFIX):
        return read_loads(spark, location, _PUBLISHED_EVENTS_SCHEMA)
    event_id = F.get_json_object("payload", f"$.{FIELDS['event_id']}")
    return read_log(spark, location).select("seq", event_id.alias("event_id"))


def append_log(messages: DataFrame, location: str) -> None:
    """Append messages to the log. They must have an ``event_id``, and their partitions must be in ``seq`` order."""
    if location.startswith(_KAFKA_PREFIX):
        to_kafka(messages).write.format("kafka").options(
            **build_kafka_options(location, "topic")
        ).save()
    else:
        append_load(messages.select(*MESSAGE_LOG_SCHEMA.names, "event_id"), location)


def build_kafka_options(location: str, topic_option: str) -> dict[str, str]:
    """Build Kafka connector options from a topic URI."""
    servers, _, topic = location.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_KAFKA_PREFIX}host:port/topic, not {location!r}")
    return {"kafka.bootstrap.servers": servers, topic_option: topic}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to log messages.

    ``seq`` is read from the record header. For records from other producers it is derived from the offset
    and partition, so it is unique among those records and increases within each partition.
    """
    seq_header = F.get(
        F.filter("headers", lambda header: header["key"] == _SEQ_HEADER), 0
    )
    fallback_seq = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records.select(
        F.coalesce(
            seq_header["value"].cast("string").try_cast("long"), fallback_seq
        ).alias("seq"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("sent_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert log messages to Kafka records, storing ``seq`` in a header as a decimal string."""
    seq_header = F.struct(
        F.lit(_SEQ_HEADER).alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    return messages.select("msg_key", "payload", F.array(seq_header)).toDF(
        "key", "value", "headers"
    )
