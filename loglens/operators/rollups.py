"""Traffic rollups: page views and response bytes per key.

Every rollup is one hash aggregate with a partial (map-side) and a final
phase around a single shuffle on its keys, so a hot key such as one user with
a tenth of all lines is pre-aggregated in every task before it is shuffled.

Byte sums are exact 64-bit integers: ``try_sum`` yields NULL on overflow,
which the final projection turns into a job failure, independent of the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.event_time import utc_date, window_start

# Output names of the four measures: count, sum, maximum and minimum of num_bytes.
API_NAMES = ("page_views", "total_bytes", "max_bytes", "min_bytes")
SQL_NAMES = ("pageviews", "total_bytes", "max_num_bytes", "min_num_bytes")

_OVERFLOW = "sum of num_bytes overflows a 64-bit integer"


def exact_total(total: Column, non_null: Column) -> Column:
    """A ``try_sum`` that fails the job where it overflowed; ``non_null`` counts the summed values."""
    return F.when(total.isNotNull() | (non_null == 0), total).otherwise(F.raise_error(F.lit(_OVERFLOW)))


def traffic_rollup(
    logs: DataFrame,
    keys: list[Column | str],
    measures: tuple[str, ...] = ("count", "sum", "max", "min"),
    names: tuple[str, ...] = API_NAMES,
) -> DataFrame:
    """Group ``logs`` by ``keys`` and compute the requested measures of ``num_bytes``.

    ``measures`` is a subset of count, sum, max and min, in output order;
    ``names`` gives the output name of each of the four in that fixed order.
    """
    name_of = dict(zip(("count", "sum", "max", "min"), names))
    bytes_ = F.col("num_bytes")
    aggs = [F.count(F.lit(1)).alias("_views")]
    if "sum" in measures:
        aggs += [F.try_sum(bytes_).alias("_total"), F.count(bytes_).alias("_counted")]
    if "max" in measures:
        aggs.append(F.max(bytes_).alias("_max"))
    if "min" in measures:
        aggs.append(F.min(bytes_).alias("_min"))
    grouped = logs.groupBy(*keys).agg(*aggs)
    key_names = [c for c in grouped.columns if not c.startswith("_")]
    out = [F.col(k) for k in key_names]
    for m in measures:
        if m == "count":
            out.append(F.col("_views").alias(name_of[m]))
        elif m == "sum":
            out.append(exact_total(F.col("_total"), F.col("_counted")).alias(name_of[m]))
        elif m == "max":
            out.append(F.col("_max").alias(name_of[m]))
        elif m == "min":
            out.append(F.col("_min").alias(name_of[m]))
    return grouped.select(*out)


def aggregate_by_user(logs: DataFrame) -> DataFrame:
    """One row per ``user_id``: page_views, total_bytes, max_bytes, min_bytes."""
    return traffic_rollup(logs, ["user_id"])


# Per-user rollup in Spark SQL over the relation bound to {src}.
USER_ROLLUP_SQL = """
SELECT user_id,
       pageviews,
       CASE WHEN total_bytes IS NOT NULL OR counted = 0 THEN total_bytes
            ELSE raise_error('sum of num_bytes overflows a 64-bit integer') END AS total_bytes,
       max_num_bytes,
       min_num_bytes
FROM (
  SELECT user_id,
         COUNT(*) AS pageviews,
         try_sum(num_bytes) AS total_bytes,
         COUNT(num_bytes) AS counted,
         MAX(num_bytes) AS max_num_bytes,
         MIN(num_bytes) AS min_num_bytes
  FROM {src}
  GROUP BY user_id
)
"""

# One-minute tumbling count in Spark SQL over a relation with an event_ts column.
TUMBLING_COUNT_SQL = """
SELECT COUNT(*) AS pageviews, window.start AS minute
FROM {src}
GROUP BY window(event_ts, '1 minute')
"""


def sql_user_rollup(logs: DataFrame) -> DataFrame:
    """SQL per-user count, sum, maximum and minimum of ``num_bytes``."""
    return logs.sparkSession.sql(USER_ROLLUP_SQL, src=logs)


def sql_tumbling_count(timed_logs: DataFrame) -> DataFrame:
    """SQL count per one-minute window of rows carrying ``event_ts``: pageviews, minute."""
    return timed_logs.sparkSession.sql(TUMBLING_COUNT_SQL, src=timed_logs)


def per_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``, as a grouping key named ``minute``."""
    return window_start(ts, 60).alias("minute")


def per_hour(ts: Column) -> Column:
    """Start of the epoch-aligned hour holding ``ts``, named ``hour``."""
    return window_start(ts, 3600).alias("hour")


def per_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, named ``day``."""
    return utc_date(ts).alias("day")
