"""Streaming jobs over web log lines (``seq, arrived_at, line``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import alerts, weblogs, windows
from quarry.streaming.batches import BATCH_COL, newest_batch, read_batch, read_batches, write_batch
from quarry.streaming.common import append_new_rows, append_to_table, for_each_batch, state_partitions, write_new_rows
from quarry.streaming.live_reports import LiveTop
from quarry.streaming.sources import number_lines

LOG_LINES = "seq bigint, arrived_at timestamp, line string"
FILE_LINES = f"file string, {LOG_LINES}"
URL_PANES = "url string, s bigint, n bigint"
STATUS_PANES = "s bigint, success bigint, error bigint"
ALERTS = "tick timestamp, success bigint, error bigint, ratio double"
PROGRESS = "final_tick bigint, last_alert timestamp"


def ingest_log(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every arriving row, unchanged, into a table (exactly once)."""
    return append_to_table(lines.select("seq", "arrived_at", "line"), table_path, checkpoint, trigger)


LOADED_LOG = (
    "ip string, remote_user string, event_time timestamp, event_time_utc timestamp, url string, status int, "
    "bytes bigint, referer string, agent string"
)


def load_log_files(
    lines: DataFrame, table_root: str, quarantine_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load text lines (``line``) into a typed table, and those that do not
    parse into a quarantine table.  Both are keyed by batch id, so a batch that
    runs again after a failure replaces its own rows."""

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(weblogs.typed_fields(weblogs.parse_access_log(batch, on_error="drop")), table_root, batch_id)
        write_batch(weblogs.bad_lines(batch).select("arrived_at", "line"), quarantine_root, batch_id)

    return for_each_batch(lines, load, checkpoint, trigger)


def loaded_log(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed table that :func:`load_log_files` fills."""
    return read_batches(spark, table_root, LOADED_LOG).drop(BATCH_COL)


def dedupe_log(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land each ``seq`` once, however late it arrives.  Re-deliveries repeat
    the arrival time.

    Lines of text files land once per ``file`` and ``seq``, their place in it,
    even when all files are read again from the start.
    """
    if "file" not in lines.columns:
        rows = lines.select("seq", "arrived_at", "line")
        return append_new_rows(rows, ["seq"], "arrived_at", table_path, checkpoint, trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        write_new_rows(number_lines(batch), ["file", "seq"], "arrived_at", table_path, batch_id)

    return for_each_batch(lines, land, checkpoint, trigger)


def hourly_status_counts(
    lines: DataFrame, result_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Lines per status and event-time hour, no watermark (late lines still
    count in their hour).  Each trigger publishes the counts that changed, under
    its batch id; :func:`latest_result` has the whole table."""
    counts = windows.hourly_status_counts(weblogs.parse_access_log(lines))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, result_root, batch_id)

    with state_partitions(lines.sparkSession):
        return for_each_batch(counts, publish, checkpoint, trigger, mode="update")


def latest_result(spark: SparkSession, result_root: str, schema: str) -> DataFrame:
    """The counts last published for each key, ordered.  ``schema`` ends with the
    count, which only grows, so the largest is the last."""
    rows = read_batches(spark, result_root, schema).drop(BATCH_COL)
    *keys, count = rows.columns
    return rows.groupBy(*keys).agg(F.max(count).alias(count)).orderBy(*keys)


HOURLY_COUNTS = "window_start timestamp, window_end timestamp, status string, count bigint"


def hourly_status_counts_watermarked(
    lines: DataFrame, table_path: str, checkpoint: str, lateness: str = "15 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly status counts that emit each hour once, when the event-time
    watermark (latest logged time minus ``lateness``) passes its end.  A line
    is dropped when its hour already ended at the watermark of the previous
    micro-batch (Structured Streaming judges a window's rows by the window's
    end); the state holds only open hours."""
    parsed = weblogs.parse_access_log(lines, on_error="drop").withColumn("_et", weblogs.event_time("date_time"))
    counts = (
        parsed.where(F.col("_et").isNotNull())
        .withWatermark("_et", lateness)
        .groupBy(F.window("_et", "1 hour").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "count")
    )
    with state_partitions(lines.sparkSession):
        return append_to_table(counts, table_path, checkpoint, trigger)


def agent_report(lines: DataFrame, report_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch (one second of arrivals when run live), requests per
    agent, written as JSON under the batch's own folder; empty batches write
    nothing."""

    def report(batch: DataFrame, batch_id: int) -> None:
        agents = weblogs.filter_agents(weblogs.parse_access_log(batch))
        counts = agents.groupBy(F.date_trunc("second", "arrived_at").alias("second"), "agent").agg(
            F.count(F.lit(1)).alias("count")
        )
        if not counts.isEmpty():
            write_batch(counts, report_root, batch_id, fmt="json")

    return for_each_batch(lines, report, checkpoint, trigger)


AGENT_REPORT = "second timestamp, agent string, count bigint"


def read_agent_report(spark: SparkSession, report_root: str) -> DataFrame:
    """Requests per second and agent over all batches; a second whose lines
    came in several batches is one row per agent."""
    parts = read_batches(spark, report_root, AGENT_REPORT, fmt="json")
    return parts.groupBy("second", "agent").agg(F.sum("count").alias("count"))


def url_counts(lines: DataFrame) -> DataFrame:
    """Requests per strict URL and arrival second: ``url, s, n``."""
    urls = weblogs.request_urls(weblogs.parse_access_log(lines))
    return windows.key_panes(urls, F.col("url_strict"), "arrived_at", "url")


TOP_URLS = LiveTop("url", "hits")


def live_top_urls(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Report the ten most requested URLs of the last five minutes at every second, as the stream runs.

    ``TOP_URLS.read(spark, root)`` has the reports so far.
    """
    return TOP_URLS.start(lines, url_counts, root, checkpoint, trigger)


def url_panes(lines: DataFrame, panes_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Requests per strict URL and arrival second, one pane table per batch.

    The sliding top-URL report is derived from the panes, which are the
    job's window state: they survive restarts and replays overwrite them."""

    def panes(batch: DataFrame, batch_id: int) -> None:
        write_batch(url_counts(batch), panes_root, batch_id)

    return for_each_batch(lines, panes, checkpoint, trigger)


def top_urls_from_panes(
    spark: SparkSession, panes_root: str, window: int = 300, k: int = 10, since: int | None = None
) -> DataFrame:
    """Top URLs of the trailing window at each tick, from the stored panes
    (a second split across batches is merged first).

    With ``since`` (epoch seconds) only ticks after it are reported and only
    panes that still count at those ticks are read, so a live report costs
    one window of panes, not the stream's whole history."""
    panes = windows.panes_since(read_batches(spark, panes_root, URL_PANES), window, since)
    panes = panes.groupBy("url", "s").agg(F.sum("n").alias("n"))
    return windows.ticks_after(windows.top_k_sliding(panes, "url", window, k, count_name="hits"), since)


def _merged_status_panes(spark: SparkSession, panes_root: str, before: int | None = None) -> DataFrame:
    panes = read_batches(spark, panes_root, STATUS_PANES, before=before)
    return panes.groupBy("s").agg(F.sum("success").alias("success"), F.sum("error").alias("error"))


def _alarm_step(
    spark: SparkSession,
    panes_root: str,
    alerts_root: str,
    progress_root: str,
    batch_id: int,
    final_tick: int,
    window: int,
    cooldown: int,
) -> None:
    """Emit alerts for ticks in (previous final tick, ``final_tick``].

    The previous final tick and the last alert come from the progress row of
    the newest smaller batch id (every step writes one), so a batch reads one
    small row, not the history, and a replay of this batch recomputes the
    same rows."""
    earlier = newest_batch(spark, progress_root, PROGRESS, before=batch_id)
    prior = None if earlier is None else read_batch(spark, progress_root, PROGRESS, earlier).first()
    lo = prior.final_tick if prior is not None else None
    last_alert = prior.last_alert if prior is not None else None

    def progress(tick: int, alert) -> None:
        write_batch(spark.createDataFrame([(int(tick), alert)], PROGRESS), progress_root, batch_id)

    if lo is not None and final_tick <= lo:
        progress(lo, last_alert)
        return
    panes = _merged_status_panes(spark, panes_root, before=batch_id + 1)
    if lo is not None:
        panes = panes.where(F.col("s") >= lo - window)
    totals = windows.sliding_status_totals(panes, window)
    in_range = F.unix_seconds("tick") <= final_tick
    if lo is not None:
        in_range = in_range & (F.unix_seconds("tick") > lo)
    breaches = alerts.error_ratio_breaches(totals.where(in_range))
    if last_alert is not None:
        seed = spark.createDataFrame([(last_alert, 0, 0, None)], ALERTS)
        fired = alerts.alerts_with_cooldown(breaches.unionByName(seed), cooldown).where(F.col("tick") != F.lit(last_alert))
    else:
        fired = alerts.alerts_with_cooldown(breaches, cooldown)
    write_batch(fired, alerts_root, batch_id)
    newest_alert = read_batch(spark, alerts_root, ALERTS, batch_id).agg(F.max("tick")).first()[0]
    progress(final_tick, newest_alert if newest_alert is not None else last_alert)


def error_ratio_alarm(
    lines: DataFrame,
    state_root: str,
    checkpoint: str,
    window: int = 3600,
    cooldown: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alert when errors outweigh successes over the trailing hour.

    Each batch stores its per-second status panes, then alerts on every tick
    up to the newest arrival second seen (later ticks can still change) with
    the cooldown measured from the last stored alert.  Call
    :func:`flush_alarm` after the input ends to settle the remaining ticks.
    """
    spark = lines.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        classified = weblogs.classify_status(weblogs.parse_access_log(batch))
        write_batch(windows.status_panes(classified), f"{state_root}/panes", batch_id)
        # The newest second of this batch's own panes (one partition, pruned by
        # batch id); earlier batches' newest seconds are in the progress table.
        newest = read_batch(spark, f"{state_root}/panes", STATUS_PANES, batch_id).agg(F.max("s")).first()[0]
        if newest is not None:
            _alarm_step(
                spark, f"{state_root}/panes", f"{state_root}/alerts", f"{state_root}/progress",
                batch_id, int(newest), window, cooldown,
            )

    return for_each_batch(lines, step, checkpoint, trigger)


def flush_alarm(spark: SparkSession, state_root: str, window: int = 3600, cooldown: int = 10) -> None:
    """Settle all ticks up to the last arrival second plus the window."""
    panes = _merged_status_panes(spark, f"{state_root}/panes")
    newest = panes.agg(F.max("s")).first()[0]
    if newest is None:
        return
    done = newest_batch(spark, f"{state_root}/progress", PROGRESS)
    batch_id = 0 if done is None else done + 1
    _alarm_step(
        spark, f"{state_root}/panes", f"{state_root}/alerts", f"{state_root}/progress",
        batch_id, int(newest) + window, window, cooldown,
    )


def alarm_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    return read_batches(spark, f"{state_root}/alerts", ALERTS).drop(BATCH_COL)
