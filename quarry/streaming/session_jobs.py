"""Live browsing sessions, kept as session fragments that merge in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import sessions, weblogs
from quarry.streaming.batches import BATCH_COL, newest_batch, read_batch, read_batches, write_batch
from quarry.streaming.common import for_each_batch
from quarry.streaming.sources import number_lines

OPEN_SESSIONS = "ip string, session_start timestamp, session_end timestamp, requests bigint, urls array<string>"


def live_sessions(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    gap: int = 300,
    max_urls: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the sessions of all keys, and publish those now open after each batch.

    A batch's own sessions are merged with those still open before it and
    stored under ``root/sessions``.  The open ones among them, whose last row is
    at most ``gap`` seconds before the newest row so far, are published under
    ``root/open`` and carried to the next batch; the others are closed.  A row
    that comes late, by however much, is stored as a session of its own and
    joined to its neighbours by :func:`all_sessions`.  Rows without a time
    belong to no session.
    """
    stored = f"{root}/sessions"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = number_lines(batch).where("arrived_at is not null")
        rows = sessions.session_input(weblogs.parse_access_log(timed))
        parts = sessions.hourly_fragments(rows, gap, max_urls)
        earlier = newest_batch(spark, stored, sessions.FRAGMENT, before=batch_id)
        if earlier is not None:
            parts = parts.unionByName(_still_open(read_batch(spark, stored, sessions.FRAGMENT, earlier), gap))
        write_batch(sessions.merge_fragments(parts, gap, max_urls, few_an_hour=True), stored, batch_id)
        now_open = _still_open(read_batch(spark, stored, sessions.FRAGMENT, batch_id), gap)
        write_batch(sessions.as_sessions(now_open), f"{root}/open", batch_id)

    return for_each_batch(lines, step, checkpoint, trigger)


def _still_open(stored: DataFrame, gap: int) -> DataFrame:
    """Sessions of one batch that were open after it.  The session of the newest
    row is always among them, so the latest end is the time of that row."""
    newest = stored.agg(F.max("end")).first()[0]
    return stored.drop(BATCH_COL).where(F.col("end") >= F.lit(newest) - gap * 1_000_000)


def open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The list of open sessions that the newest batch published."""
    newest = newest_batch(spark, f"{root}/open", OPEN_SESSIONS)
    if newest is None:
        return spark.createDataFrame([], OPEN_SESSIONS)
    return read_batch(spark, f"{root}/open", OPEN_SESSIONS, newest).drop(BATCH_COL)


def all_sessions(spark: SparkSession, root: str, gap: int = 300, max_urls: int = 10) -> DataFrame:
    """Every session so far, closed or open, with late rows in their place."""
    parts = read_batches(spark, f"{root}/sessions", sessions.FRAGMENT)
    ends = parts.groupBy(BATCH_COL).agg(F.max("end").alias("_newest"))
    last = newest_batch(spark, f"{root}/sessions", sessions.FRAGMENT)
    # What was open after a batch is part of the next one.
    closed = F.col("end") < F.col("_newest") - gap * 1_000_000
    parts = parts.join(ends, BATCH_COL).where(closed | (F.col(BATCH_COL) == F.lit(last)))
    return sessions.as_sessions(sessions.merge_fragments(parts, gap, max_urls))
