"""Schemas of the log record and of every table the jobs write.

Schemas are fixed constants; nothing is ever inferred from the data.  Two
column orders exist for the same nine log fields: the "log" order used by the
DataFrame jobs and the "SQL" order used by the SQL and streaming jobs.  Jobs
always bind columns by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine keys of a log record, in the order of the typed log table.
LOG_FIELDS = (
    "ip",
    "user_id",
    "lat",
    "lng",
    "timestamp",
    "http_request",
    "http_response",
    "num_bytes",
    "user_agent",
)

# The same nine fields in the order of the SQL and streaming jobs.
SQL_LOG_FIELDS = (
    "user_id",
    "ip",
    "lat",
    "lng",
    "timestamp",
    "http_request",
    "user_agent",
    "http_response",
    "num_bytes",
)

TEXT_FIELDS = ("ip", "user_id", "timestamp", "http_request", "user_agent")
COORDINATE_FIELDS = ("lat", "lng")
INTEGER_FIELDS = ("http_response", "num_bytes")

FIELD_TYPES = {
    **{name: T.StringType() for name in TEXT_FIELDS},
    **{name: T.DoubleType() for name in COORDINATE_FIELDS},
    **{name: T.LongType() for name in INTEGER_FIELDS},
}


def log_schema(fields=LOG_FIELDS) -> T.StructType:
    """Nullable struct of the given log fields, in the given order."""
    return T.StructType([T.StructField(f, FIELD_TYPES[f], True) for f in fields])


LOG = log_schema(LOG_FIELDS)
SQL_LOG = log_schema(SQL_LOG_FIELDS)
TRIMMED_LOG = log_schema(tuple(f for f in LOG_FIELDS if f != "user_agent"))

LINE = T.StructType([T.StructField("value", T.StringType(), True)])

# A message as the stream jobs see it, whatever the broker.
MESSAGE = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("receive_time", T.TimestampType(), True),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# The message table as retained on disk: attributes as a list of pairs.
MESSAGE_TABLE = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("receive_time", T.TimestampType(), True),
        T.StructField(
            "attributes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType(), True),
                        T.StructField("value", T.StringType(), True),
                    ]
                )
            ),
            True,
        ),
        T.StructField("payload", T.StringType(), True),
    ]
)
