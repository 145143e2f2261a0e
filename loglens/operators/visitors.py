"""What visitors do over time: visits, paths through the site, peak rates, pages, retention and shared devices.

All functions take typed log rows with ``event_ts`` (see :func:`loglens.operators.windows.with_event_time`) where
they need a time. One user, address or page may hold a large part of all rows, so rows are first combined by key
and a slice of time (or by key and user), which every task does before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.event_time import utc_date
from loglens.operators.components import component_roots
from loglens.operators.rollups import exact_total
from loglens.workspace import stored

#: The user id that stands for everybody who isn't signed in.
ANONYMOUS = "anonymous"


def _slot(e: Column, width: int) -> Column:
    """The start of the ``width`` milliseconds, counted from 1970, that hold ``e``."""
    return e - F.pmod(e, F.lit(width))


def _visits(slots: DataFrame, gap: int) -> DataFrame:
    """Append ``session``, the number of the visit, to rows ``user_id, ip, slot, first, last``.

    Rows within one slot as wide as the gap always belong to one visit, so a key comes down to one row per slot
    before its rows are put in order.
    """
    in_order = Window.partitionBy("user_id", "ip").orderBy("slot")
    begins = F.coalesce((F.col("first") - F.lag("last").over(in_order) >= gap).cast("int"), F.lit(1))
    return slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order)).drop("begins")


def user_sessions(logs: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """One row per visit: what a ``user_id`` did from one ``ip`` without a break of ``gap_seconds``.

    Columns: ``user_id, ip, session_start, session_end, page_views, total_bytes``.
    """
    gap = round(gap_seconds * 1000)
    e = F.unix_millis("event_ts")
    slots = logs.groupBy("user_id", "ip", _slot(e, gap).alias("slot")).agg(
        F.min(e).alias("first"), F.max(e).alias("last"), F.count(F.lit(1)).alias("views"),
        exact_total(F.try_sum("num_bytes"), F.count("num_bytes")).alias("bytes"),
    )
    visits = _visits(slots, gap).groupBy("user_id", "ip", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("page_views"),
        exact_total(F.try_sum("bytes"), F.count("bytes")).alias("total_bytes"),
    )
    return visits.select(
        "user_id", "ip", F.timestamp_millis("first").alias("session_start"),
        F.timestamp_millis("last").alias("session_end"), "page_views", "total_bytes",
    )


def page_funnel(logs: DataFrame, pages: Sequence[str] = ("/", "/cart", "/checkout"), gap_seconds: float = 1800) -> DataFrame:
    """How many visits go through the given pages in this order: ``step, page, visits, share`` of all visits.

    A visit reaches a step if it asks for the pages up to it at rising times; other pages may lie between. The
    earliest time at which each visit can have come that far is enough to decide the next step, so no visit's
    requests are gathered. A visit ends with a break of ``gap_seconds``.
    """
    gap = round(gap_seconds * 1000)
    visit = ["user_id", "ip", "session"]
    requests = stored(
        logs.select("user_id", "ip", F.unix_millis("event_ts").alias("e"), requested_page(F.col("http_request")).alias("page")),
        "requests").withColumn("slot", _slot(F.col("e"), gap))
    slots = requests.groupBy("user_id", "ip", "slot").agg(F.min("e").alias("first"), F.max("e").alias("last"))
    slots = stored(_visits(slots, gap).select(*visit, "slot"), "visits")
    asked = requests.where(F.col("page").isin(*pages)).select("user_id", "ip", "slot", "e", "page").distinct()
    asked = stored(asked.join(slots, ["user_id", "ip", "slot"]).select(*visit, "page", "e"), "listed-requests")
    reached = slots.select(*visit).distinct().withColumn("at", F.lit(-(2**62)))
    every, rows = reached.count(), []
    for step, page in enumerate(pages, 1):
        later = asked.where(F.col("page") == page).join(reached, visit).where(F.col("e") > F.col("at"))
        reached = stored(later.groupBy(*visit).agg(F.min("e").alias("at")), "reached")
        visits = reached.count()
        rows.append((step, page, visits, visits / every if every else None))
    return logs.sparkSession.createDataFrame(rows, "step int, page string, visits long, share double")


def client_peak_rate(logs: DataFrame, span_seconds: float = 60) -> DataFrame:
    """The busiest ``span_seconds`` of every ``ip``, which may begin at any instant.

    Columns: ``ip, requests, peak_requests, peak_start``; of equally busy spans the earliest counts. An address is
    cut into stretches of ten spans, each with a copy of the next stretch's first span, so a busy address is
    counted by many tasks.
    """
    span = round(span_seconds * 1000)
    e, stretch = F.col("e"), 10 * span
    counts = logs.groupBy("ip", F.unix_millis("event_ts").alias("e")).agg(F.count(F.lit(1)).alias("n"))
    own = _slot(e, stretch)
    also_before = F.when(e - own < span, F.array(own, own - stretch)).otherwise(F.array(own))
    ahead = Window.partitionBy("ip", "stretch").orderBy("e").rangeBetween(0, span - 1)
    spans = (
        counts.withColumn("stretch", F.explode(also_before))
        .withColumn("inside", F.sum("n").over(ahead))
        .where(F.col("stretch") == own)
    )
    peak = F.max(F.struct(F.col("inside"), (-e).alias("earliest")))
    return spans.groupBy("ip").agg(F.sum("n").alias("requests"), peak.alias("peak")).select(
        "ip", "requests", F.col("peak.inside").alias("peak_requests"),
        F.timestamp_millis(-F.col("peak.earliest")).alias("peak_start"),
    )


def requested_page(request: Column) -> Column:
    """The page of a request line (method, target, protocol): its target up to the first question mark.

    The target stands between the first and the last space; with fewer than two spaces the page is empty.
    """
    return F.substring_index(F.regexp_extract(request, r"(?s)^[^ ]* (.*) [^ ]*$", 1), "?", 1)


def page_traffic(logs: DataFrame) -> DataFrame:
    """Per page: ``page, page_views, users, errors, total_bytes``; errors are answers from 400 to 599."""
    failed = F.count(F.when(F.col("http_response").between(400, 599), True))
    by_user = logs.groupBy(requested_page(F.col("http_request")).alias("page"), "user_id").agg(
        F.count(F.lit(1)).alias("views"), failed.alias("failed"),
        exact_total(F.try_sum("num_bytes"), F.count("num_bytes")).alias("bytes"),
    )
    return by_user.groupBy("page").agg(
        F.sum("views").alias("page_views"), F.count("user_id").alias("users"), F.sum("failed").alias("errors"),
        exact_total(F.try_sum("bytes"), F.count("bytes")).alias("total_bytes"),
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many came back in each later week.

    Columns: ``cohort_week`` (its Monday, UTC), ``weeks_later``, ``users`` and ``cohort_users``. Weeks in which
    none of the cohort came have no row. Anonymous traffic is left out.
    """
    week = F.trunc(utc_date(F.col("event_ts")), "week").alias("week")
    seen = logs.where(F.col("user_id") != ANONYMOUS).select("user_id", week).distinct()
    cohorts = seen.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = cohorts.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("users"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", "users", first.alias("cohort_users"))


def linked_users(logs: DataFrame) -> DataFrame:
    """Groups of users that share a device, directly or through others: ``user_id, group_id, group_users``.

    A device is an ``ip`` with a ``user_agent``; an empty one or a hyphen names none. ``group_id`` is the group's
    smallest user id. Each user of a device is linked with its first one only, which joins the same groups as all
    pairs would. Anonymous traffic is left out.
    """
    seen = stored(logs.where(F.col("user_id") != ANONYMOUS).select("user_id", "ip", "user_agent").distinct(), "devices")
    named = seen.where(~F.col("user_agent").isin("", "-"))
    first = named.groupBy("ip", "user_agent").agg(F.min("user_id").alias("b"))
    links = named.join(first, ["ip", "user_agent"]).select(F.col("user_id").alias("a"), "b")
    users = seen.select("user_id").distinct()
    grouped = users.join(component_roots(links), F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("root", "user_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "group_users")


def unusual_minutes(logs: DataFrame, factor: float = 5) -> DataFrame:
    """Every minute's traffic beside what is normal for its hour of the week.

    Columns: ``minute, page_views, usual, spread, unusual``, for each UTC minute from the first to the last with a log.
    ``usual`` is the median over the minutes in the same hour of the same weekday and ``spread`` the median
    distance from it; a minute is unusual if it is more than ``factor`` times the spread away, or ``factor`` views
    where the spread is smaller than one.
    """
    seconds = F.unix_seconds("event_ts")
    counts = stored(
        logs.groupBy((seconds - F.pmod(seconds, F.lit(60))).alias("start")).agg(F.count(F.lit(1)).alias("page_views")),
        "minute-counts")
    first, last = counts.agg(F.min("start"), F.max("start")).first()
    every = logs.sparkSession.range(first or 0, (last + 60) if last is not None else 0, 60).withColumnRenamed("id", "start")
    hour = F.pmod(F.floor(F.col("start") / 3600), F.lit(168)).alias("hour")
    minutes = every.join(counts, "start", "left").select("start", hour, F.coalesce("page_views", F.lit(0)).alias("page_views"))
    usual = minutes.groupBy("hour").agg(F.median("page_views").alias("usual"))
    apart = minutes.join(usual, "hour").withColumn("apart", F.abs(F.col("page_views") - F.col("usual")))
    spread = apart.groupBy("hour").agg(F.median("apart").alias("spread"))
    return apart.join(spread, "hour").select(
        F.timestamp_seconds("start").alias("minute"), "page_views", "usual", "spread",
        (F.col("apart") > factor * F.greatest("spread", F.lit(1.0))).alias("unusual"))
