"""Browsing sessions per client key, split by idle gaps.

A session is a maximal run of one key's rows (ordered by arrival time, then
sequence number) whose consecutive gaps are at most ``gap`` seconds.  The
batch form never orders a whole key in one task: rows are windowed per
(key, hour bucket), and sessions that cross bucket edges are stitched
through a small per-bucket table, which also holds one hot client's work to
one bucket per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.weblogs import ERROR_MARK, url_of
from quarry.session import ensure_checkpoint_dir

SESSION_BUCKET = 3600


def session_input(parsed_logs: DataFrame) -> DataFrame:
    """Key (parsed ip, NULL without one, ``[ERROR]`` when unparsed), arrival
    time, sequence number and lenient URL of every row."""
    key = F.when(F.col("parsed"), F.col("ip")).otherwise(F.lit(ERROR_MARK))
    url = F.when(F.col("parsed"), url_of("request", strict=False)).otherwise(F.lit(ERROR_MARK))
    return parsed_logs.select(key.alias("ip"), "arrived_at", "seq", url.alias("url"))


#: A session, or the part of it that some of its rows make up.  Times are epoch microseconds.
FRAGMENT = "ip string, start bigint, end bigint, requests bigint, firsts array<struct<t:bigint,seq:bigint,url:string>>"


def sessionize(rows: DataFrame, gap: int = 300, max_urls: int = 10, bucket: int = SESSION_BUCKET) -> DataFrame:
    """One row per session: ``ip, session_start, session_end, requests, urls``
    where ``urls`` are the first ``max_urls`` URLs in order, repeats kept."""
    return as_sessions(session_fragments(rows, gap, max_urls, bucket))


def as_sessions(fragments: DataFrame) -> DataFrame:
    return fragments.select(
        "ip",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "requests",
        F.transform("firsts", lambda x: x["url"]).alias("urls"),
    )


def merge_fragments(fragments: DataFrame, gap: int = 300, max_urls: int = 10, few_an_hour: bool = False) -> DataFrame:
    """Join a key's :data:`FRAGMENT` rows that overlap or lie at most ``gap`` apart.

    Fragments of any split of the rows merge to the sessions of all rows: the
    end of one is always a row within ``gap`` of the next.  So those that start
    in the same hour are merged first; of a busy key, only the few sessions
    that an hour has room for meet in one task.  ``few_an_hour`` says that there
    are no more already, as from :func:`hourly_fragments`; one shuffle does then.
    """
    if not few_an_hour:
        hour = F.floor(F.col("start") / F.lit(SESSION_BUCKET * 1_000_000))
        fragments = _merged(fragments.withColumn("_hour", hour), ["ip", "_hour"], gap, max_urls)
    return _merged(fragments, ["ip"], gap, max_urls)


def hourly_fragments(rows: DataFrame, gap: int = 300, max_urls: int = 10) -> DataFrame:
    """The sessions of ``rows`` within each hour as :data:`FRAGMENT` rows, for :func:`merge_fragments`.

    Rows are shuffled once, by key and hour, and sorted once.
    """
    t = F.unix_micros("arrived_at")
    order = Window.partitionBy("ip", "_hour").orderBy("_row")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "ip",
        F.floor(t / F.lit(SESSION_BUCKET * 1_000_000)).alias("_hour"),
        F.struct(t.alias("t"), "seq", "url").alias("_row"),
    )
    rows = rows.withColumn("_before", F.lag("_row.t").over(order)).withColumn("_n", F.row_number().over(order))
    opens = F.col("_before").isNull() | (F.col("_row.t") - F.col("_before") > gap * 1_000_000)
    opened = F.max(F.when(opens, F.struct(F.col("_row.t").alias("start"), F.col("_n").alias("n")))).over(upto)
    rows = rows.withColumn("_opened", opened)
    return (
        rows.groupBy("ip", "_hour", F.col("_opened.start").alias("start"))
        .agg(
            F.max("_row.t").alias("end"),
            F.count(F.lit(1)).alias("requests"),
            F.collect_list(F.when(F.col("_n") - F.col("_opened.n") < max_urls, F.col("_row"))).alias("firsts"),
        )
        .drop("_hour")
    )


def _merged(fragments: DataFrame, keys: list[str], gap: int, max_urls: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(reached.isNull() | (F.col("start") - reached > gap * 1_000_000), F.col("start"))
    session = F.max("_opened").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        fragments.withColumn("_opened", opened)
        .withColumn("_session", session)
        .groupBy(*keys, F.col("_session").alias("start"))
        .agg(
            F.max("end").alias("end"),
            F.sum("requests").alias("requests"),
            F.slice(F.array_sort(F.flatten(F.collect_list("firsts"))), 1, max_urls).alias("firsts"),
        )
    )


def _session_rows(rows: DataFrame, gap: int, bucket: int) -> DataFrame:
    """The rows (key ``_kn, _k, ip``, time ``_t``, ``seq, url``, hour ``_b``) with the ``_start`` of their session."""
    gap_us = gap * 1_000_000
    df = rows.select(
        F.col("ip").isNull().alias("_kn"),
        F.coalesce(F.col("ip"), F.lit("")).alias("_k"),
        F.col("ip"),
        F.unix_micros("arrived_at").alias("_t"),
        "seq",
        "url",
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket * 1_000_000)).cast("long"))
    keys = ["_kn", "_k"]
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t", "seq")
    # The narrow rows feed both the per-bucket table and the join back to it;
    # writing them once avoids parsing the input twice, and the checkpoint
    # keeps its (key, bucket) partitioning, so neither branch shuffles it again.
    ensure_checkpoint_dir(rows.sparkSession)
    df = df.withColumn("_prev", F.lag("_t").over(in_bucket)).checkpoint()
    per_bucket = df.groupBy(*keys, "_b").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max(F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap_us), F.col("_t"))).alias(
            "_gap_start"
        ),
    )
    order = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(order)).withColumn(
        "_first_starts", F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_us)
    )
    per_bucket = per_bucket.withColumn(
        "_last_start", F.coalesce("_gap_start", F.when(F.col("_first_starts"), F.col("_first")))
    ).withColumn(
        "_carried",
        F.last("_last_start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
    )
    df = df.join(per_bucket.select(*keys, "_b", "_first_starts", "_carried"), [*keys, "_b"])
    is_start = F.when(F.col("_prev").isNull(), F.col("_first_starts")).otherwise(F.col("_t") - F.col("_prev") > gap_us)
    # Exact copies tie on (time, seq); along the first pass their ``_prev``
    # never decreases, so ordering by it too replays the same row order.
    upto = (
        Window.partitionBy(*keys, "_b")
        .orderBy("_t", "seq", F.col("_prev").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("_start", F.coalesce(F.max(F.when(is_start, F.col("_t"))).over(upto), F.col("_carried")))


def session_fragments(rows: DataFrame, gap: int = 300, max_urls: int = 10, bucket: int = SESSION_BUCKET) -> DataFrame:
    """The sessions of ``rows`` as :data:`FRAGMENT` rows."""
    keys = ["_kn", "_k"]
    df = _session_rows(rows, gap, bucket)
    # Only a row among the first max_urls of its session within its bucket
    # can be among the session's first max_urls overall.
    pos = Window.partitionBy(*keys, "_b", "_start").orderBy("_t", "seq", "url")
    df = df.withColumn("_pos", F.row_number().over(pos))
    first = F.when(F.col("_pos") <= max_urls, F.struct(F.col("_t").alias("t"), F.col("seq"), F.col("url")))
    parts = df.groupBy(*keys, "_start", "_b").agg(
        F.first("ip", ignorenulls=True).alias("ip"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_t").alias("_end"),
        F.collect_list(first).alias("_firsts"),
    )
    # Only buckets entered before the session has max_urls rows can add URLs.
    earlier = Window.partitionBy(*keys, "_start").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_seen", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    needed = F.when(F.col("_seen") < max_urls, F.col("_firsts"))
    sessions = parts.groupBy(*keys, "_start").agg(
        F.first("ip", ignorenulls=True).alias("ip"),
        F.sum("_n").alias("requests"),
        F.max("_end").alias("_end"),
        F.slice(F.array_sort(F.flatten(F.collect_list(needed))), 1, max_urls).alias("_firsts"),
    )
    return sessions.select(
        "ip",
        F.col("_start").alias("start"),
        F.col("_end").alias("end"),
        F.col("requests").cast("long"),
        F.col("_firsts").alias("firsts"),
    )


def funnel(rows: DataFrame, steps: dict[str, Column], gap: int = 300, bucket: int = SESSION_BUCKET) -> DataFrame:
    """Per hour in which sessions start, their number (``visits``) and how many get to each of ``steps``.

    ``steps`` are conditions on ``url``.  A session gets to a step with a
    row that fulfils it after the earliest row with which it got to the step
    before; other rows in between don't matter.  Only the earliest row of each
    session and step is kept, so busy sessions are reduced before the shuffle.
    """
    session = ["_kn", "_k", "_start"]
    at = F.struct("_t", "seq").alias("at")
    rows = _session_rows(rows, gap, bucket).select(*session, at, "url").checkpoint()
    reached = rows.groupBy(*session).agg(F.min("at").alias("since"))
    levels = [reached.select("_start", F.lit("visits").alias("step"))]
    for name, fulfilled in steps.items():
        later = rows.where(fulfilled)
        if len(levels) > 1:
            later = later.join(reached, session).where("at > since")
        reached = later.groupBy(*session).agg(F.min("at").alias("since"))
        levels.append(reached.select("_start", F.lit(name).alias("step")))
    hour = F.date_trunc("hour", F.timestamp_micros("_start")).alias("hour")
    return (
        reduce(DataFrame.unionByName, levels)
        .groupBy(hour)
        .agg(*(F.count(F.when(F.col("step") == name, 1)).alias(name) for name in ("visits", *steps)))
    )


def active_sessions(rows: DataFrame, as_of: dt.datetime, gap: int = 300, max_urls: int = 10) -> DataFrame:
    """Sessions built from rows arriving before ``as_of`` that are still open
    then: their last arrival is at or after ``as_of - gap``."""
    before = rows.where(F.col("arrived_at") < F.lit(as_of))
    recent = before.where(F.col("arrived_at") >= F.lit(as_of - dt.timedelta(seconds=gap))).select("ip").distinct()
    # Keys without a recent row have no open session, so their history need not be ordered.
    before = before.join(recent.withColumnRenamed("ip", "_ip"), F.col("ip").eqNullSafe(F.col("_ip")), "left_semi")
    done = sessionize(before, gap, max_urls)
    return done.where(F.col("session_end") >= F.lit(as_of - dt.timedelta(seconds=gap)))


def page_steps(requests: DataFrame, gap: int = 300, bucket: int = SESSION_BUCKET) -> DataFrame:
    """How often visitors request ``to_page`` right after ``from_page``.

    ``requests`` has ``ip, arrived_at, seq, page``.  The first page of a visit
    follows NULL, and NULL follows its last.  Neighbours are found per key and
    hour; only the first and last request of each hour are compared across hours.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    at = F.unix_micros("arrived_at")
    rows = requests.select(
        "ip",
        F.floor(at / F.lit(bucket * 1_000_000)).alias("hour"),
        F.struct(at.alias("t"), "seq", "page").alias("now"),
    )
    in_hour = Window.partitionBy("ip", "hour").orderBy("now")
    rows = rows.withColumn("before", F.lag("now").over(in_hour)).checkpoint()
    hours = rows.groupBy("ip", "hour").agg(F.min("now").alias("first"), F.max("now").alias("last"))
    by_hour = Window.partitionBy("ip").orderBy("hour")
    pairs = (
        rows.where("before is not null")
        .select("before", "now")
        .union(hours.select(F.lag("last").over(by_hour), "first"))
        .union(hours.groupBy("ip").agg(F.max("last").alias("last")).select("last", F.lit(None)))
    )
    earlier, later, none = F.col("before.page"), F.col("now.page"), F.lit(None).cast("string")

    def step(a, b):
        return F.struct(a.alias("from_page"), b.alias("to_page"))

    same_visit = F.col("now.t") - F.col("before.t") <= gap * 1_000_000
    steps = F.when(same_visit, F.array(step(earlier, later))).otherwise(F.array(step(earlier, none), step(none, later)))
    return (
        pairs.select(F.inline(steps))
        .where("from_page is not null or to_page is not null")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("steps"))
    )


def length_histogram(sessions: DataFrame) -> DataFrame:
    """Number of sessions per request count."""
    return sessions.groupBy("requests").agg(F.count(F.lit(1)).alias("sessions"))
