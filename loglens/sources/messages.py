"""Message subscriptions: deliveries of log payloads with their attributes.

Whatever the broker, the jobs see one row per delivery with ``message_id``,
``publish_time``, ``receive_time``, ``attributes`` as a string map and the
``payload`` text.  A retained message table stores attributes as a list of
key/value pairs; :func:`normalise` turns that into the map, the last value of a
repeated key winning.  The same function serves batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.event_time import epoch_or_rfc3339
from loglens.schemas import MESSAGE_TABLE


def attributes_map(pairs: Column) -> Column:
    """Key/value pairs to a map; a key repeated within one delivery keeps its last value."""
    last = F.filter(
        pairs,
        lambda p, i: p["key"].isNotNull()
        & ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))), lambda q: q["key"] == p["key"]),
    )
    return F.map_from_entries(last)


def from_kafka(records: DataFrame) -> DataFrame:
    """Deliveries from Kafka records read with ``includeHeaders``.

    ``message_id`` is the record's key as text, or ``topic/partition/offset``
    where it has none; the record timestamp is the publish time, the time of the
    micro-batch the receive time; headers become the attributes.
    """
    headers = F.transform(
        F.col("headers"), lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value"))
    )
    return records.select(
        F.coalesce(F.col("key").cast("string"), F.concat_ws("/", "topic", "partition", "offset")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.current_timestamp().alias("receive_time"),
        attributes_map(headers).alias("attributes"),
        F.col("value").cast("string").alias("payload"),
    )


def read_topic(spark: SparkSession, brokers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """A live Kafka topic as a stream of deliveries, from its first retained record on.

    ``brokers`` is a list such as ``host1:9092,host2:9092``; ``options`` are further options of Spark's Kafka
    source, such as ``maxOffsetsPerTrigger`` or security settings.  Needs Spark's ``spark-sql-kafka`` package.
    """
    settings = {"startingOffsets": "earliest"} | (options or {}) | {
        "kafka.bootstrap.servers": brokers, "subscribe": topic, "includeHeaders": "true"}
    return from_kafka(spark.readStream.format("kafka").options(**settings).load())


def normalise(messages: DataFrame) -> DataFrame:
    """Deliveries with ``attributes`` as a map, whether stored as a map or as pairs."""
    attrs = messages.schema["attributes"].dataType
    if isinstance(attrs, T.MapType):
        mapped = F.col("attributes")
    else:
        mapped = attributes_map(F.col("attributes"))
    cols = [c for c in ("message_id", "publish_time", "receive_time") if c in messages.columns]
    return messages.select(*cols, mapped.alias("attributes"), F.col("payload"))


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """All retained deliveries of a message table, as one batch."""
    return normalise(spark.read.schema(MESSAGE_TABLE).parquet(path))


def read_message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of message files as a stream, one micro-batch per ``files_per_trigger`` files.

    Files are taken oldest first, so a feed that lands files in receive order is
    read in receive order.
    """
    reader = spark.readStream.schema(MESSAGE_TABLE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return normalise(reader.parquet(path))


def attribute_time(messages: DataFrame, name: str = "timestamp") -> DataFrame:
    """``message_id`` and ``attr_ts``, the instant in the named attribute; fails when unreadable.

    All digits are epoch milliseconds; any other value is RFC 3339 text.
    """
    value = F.col("attributes")[name]
    instant = epoch_or_rfc3339(value)
    checked = F.when(instant.isNotNull(), instant).otherwise(
        F.raise_error(F.concat(F.lit(f"message without a readable {name} attribute: "),
                               F.coalesce(F.col("message_id"), F.lit("<null>"))))
    )
    return messages.select("message_id", checked.alias("attr_ts"))
