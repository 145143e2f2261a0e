"""Daily summaries that answer questions about any period after the raw logs are gone.

A summary has one row per day (and page), of bounded size. Periods are put together from the summaries of their
days, within the error that each function states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.event_time import utc_date
from loglens.operators.visitors import ANONYMOUS, requested_page

#: Size of a percentile sketch: ranks are off by about 0.14 per cent, and by more than 0.5 per cent almost never.
RANKS = 2048
#: Size of a user sketch, as a power of two: counts are off by about 0.4 per cent.
USERS = 16


def daily_page_sizes(logs: DataFrame) -> DataFrame:
    """Per day and page of timed logs: ``day, page, page_views`` and ``sizes``, a sketch of their ``num_bytes``."""
    return logs.groupBy(utc_date(F.col("event_ts")).alias("day"), requested_page(F.col("http_request")).alias("page")).agg(
        F.count(F.lit(1)).alias("page_views"), F.kll_sketch_agg_bigint("num_bytes", RANKS).alias("sizes"))


def page_size_percentiles(
    summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None,
) -> DataFrame:
    """Per page viewed from ``first_day`` to ``last_day``: ``page, page_views`` and the percentiles ``p50, p90, p99``.

    Without days, all are taken. Views are exact. Each percentile is a size that occurs, at most half a per cent
    of the views away from the exact rank; with up to 2,048 views it is exact.
    """
    day = F.col("day")
    chosen = summaries.where((day >= F.lit(first_day)) if first_day else F.lit(True)).where(
        (day <= F.lit(last_day)) if last_day else F.lit(True))
    pages = chosen.groupBy("page").agg(
        F.sum("page_views").alias("page_views"), F.kll_merge_agg_bigint("sizes", RANKS).alias("sizes"))
    return pages.select("page", "page_views", *[
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 99)])


def daily_users(logs: DataFrame) -> DataFrame:
    """Per day of timed logs: ``day`` and ``users``, a sketch of the distinct user ids that holds none of them.

    Anonymous traffic is left out, and days that have no other get no row.
    """
    named = logs.where(F.col("user_id") != ANONYMOUS)
    return named.groupBy(utc_date(F.col("event_ts")).alias("day")).agg(
        F.theta_sketch_agg("user_id", USERS).alias("users"))


def period_overlap(summaries: DataFrame, period: Column) -> DataFrame:
    """Users of every two periods: ``first, second, first_users, second_users, common_users``.

    ``period`` maps a day to the period that it belongs to. Counts are off by at most 3 per cent of the users
    in either period. The pairs are as many as the square of the number of periods, whatever the number of users.
    """
    periods = summaries.groupBy(period.alias("first")).agg(F.theta_union_agg("users", USERS).alias("users"))
    others = periods.select(F.col("first").alias("second"), F.col("users").alias("others"))
    return periods.join(others, F.col("first") < F.col("second")).select(
        "first", "second", F.theta_sketch_estimate("users").alias("first_users"),
        F.theta_sketch_estimate("others").alias("second_users"),
        F.theta_sketch_estimate(F.theta_intersection("users", "others")).alias("common_users"),
    )
