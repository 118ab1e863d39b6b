"""Streaming jobs over posts (``seq, posted_at, text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from quarry.functions.strings import utf16_length
from quarry.operators import text, windows
from quarry.sources.files import JSON_OPTIONS
from quarry.operators.weblogs import arrival_second
from quarry.streaming.batches import newest_batch, read_batch, read_batches, write_batch
from quarry.streaming.common import append_to_table, for_each_batch
from quarry.streaming.live_reports import LiveTop, running_lengths

TAG_PANES = "hashtag string, s bigint, n bigint"
LENGTH_PANES = "s bigint, posts bigint, total_chars bigint, max_chars bigint"
ARCHIVE_COUNTS = "rows bigint, exceeded boolean, total bigint, cut bigint"


def ingest_posts(posts: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every post row unchanged (exactly once)."""
    return append_to_table(posts.select("seq", "posted_at", "text"), table_path, checkpoint, trigger)


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Uses per hashtag and arrival second: ``hashtag, s, n``."""
    tags = text.extract_hashtags(posts, ["posted_at"])
    return windows.key_panes(tags, F.col("hashtag"), "posted_at", "hashtag")


TRENDING = LiveTop("hashtag", "uses")


def live_trending(posts: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Report the ten most used hashtags of the last five minutes at every second, as the stream runs.

    ``TRENDING.read(spark, root)`` has the reports so far.
    """
    return TRENDING.start(posts, hashtag_counts, root, checkpoint, trigger)


def hashtag_panes(posts: DataFrame, panes_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hashtag uses per arrival second, one pane table per batch."""

    def panes(batch: DataFrame, batch_id: int) -> None:
        write_batch(hashtag_counts(batch), panes_root, batch_id)

    return for_each_batch(posts, panes, checkpoint, trigger)


def trending_from_panes(
    spark: SparkSession, panes_root: str, window: int = 300, k: int = 10, since: int | None = None
) -> DataFrame:
    """Top hashtags of the trailing window at each tick, from the stored
    panes; ``since`` (epoch seconds) limits the report to later ticks and the
    read to the panes that still count at them."""
    panes = windows.panes_since(read_batches(spark, panes_root, TAG_PANES), window, since)
    panes = panes.groupBy("hashtag", "s").agg(F.sum("n").alias("n"))
    return windows.ticks_after(windows.top_k_sliding(panes, "hashtag", window, k, count_name="uses"), since)


def length_counts(posts: DataFrame) -> DataFrame:
    """``s, posts, total_chars, max_chars`` of the non-NULL posts of each arrival second, in UTF-16 units."""
    n = utf16_length("text")
    return posts.where(F.col("text").isNotNull()).groupBy(arrival_second("posted_at").alias("s")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(n).cast("long").alias("total_chars"), F.max(n).cast("long").alias("max_chars")
    )


def live_post_length(posts: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the number, total, mean and longest length of all posts so far after each batch;
    read them with :func:`live_reports.published_lengths`."""
    return running_lengths(posts, length_counts, root, checkpoint, trigger)


def length_panes(posts: DataFrame, panes_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count, total and maximum UTF-16 length of non-NULL posts per arrival
    second, one pane table per batch; the running totals derive from them."""

    def panes(batch: DataFrame, batch_id: int) -> None:
        write_batch(length_counts(batch), panes_root, batch_id)

    return for_each_batch(posts, panes, checkpoint, trigger)


def running_length_from_panes(spark: SparkSession, panes_root: str) -> DataFrame:
    from quarry.plans.posts import running_length

    panes = read_batches(spark, panes_root, LENGTH_PANES).groupBy("s").agg(
        F.sum("posts").alias("posts"), F.sum("total_chars").alias("total_chars"), F.max("max_chars").alias("max_chars")
    )
    return running_length(panes)


def capped_archive(
    posts: DataFrame, archive_root: str, checkpoint: str, max_rows: int = 100, trigger: dict | None = None
) -> StreamingQuery:
    """Archive whole arrival seconds, in order, until more than ``max_rows``
    rows are archived; the second that crosses the cap is archived whole, also
    where some of its posts only come in later batches.

    Rows go to ``archive_root/batch=<epoch second>/batch_id=<id>`` as JSON text
    lines (post texts can hold newlines), so batches never replace each other's
    rows and a replayed batch replaces its own.  The running total and the
    second of the cut are kept per batch id under ``archive_root/_counts`` and
    read back from the newest earlier id.  The caller stops the query once
    :func:`archive_exceeded` is true.
    """
    spark = posts.sparkSession
    counts_root = f"{archive_root}/_counts"

    def archive(batch: DataFrame, batch_id: int) -> None:
        prior = _newest_counts(spark, counts_root, before=batch_id)
        done, cut = (prior.total, prior.cut) if prior is not None else (0, None)
        rows = batch.withColumn("batch", arrival_second("posted_at"))
        if cut is None:
            # A running sum over the seconds of this batch tells where the cap falls.
            upto = F.sum("count").over(Window.orderBy("batch"))
            per_second = rows.groupBy("batch").count().withColumn("upto", upto + done)
            cut = per_second.where(F.col("upto") > max_rows).agg(F.min("batch")).first()[0]
        keep = rows if cut is None else rows.where(F.col("batch") <= cut)
        lines = keep.select(F.to_json(F.struct("seq", "posted_at", "text"), JSON_OPTIONS).alias("value"), "batch")
        write_batch(lines, archive_root, batch_id, fmt="text", within=["batch"])
        archived = keep.count()
        row = (archived, cut is not None, done + archived, cut)
        write_batch(spark.createDataFrame([row], ARCHIVE_COUNTS), counts_root, batch_id)

    return for_each_batch(posts, archive, checkpoint, trigger)


def _newest_counts(spark: SparkSession, counts_root: str, before: int | None = None):
    """The counts row of the newest batch id (below ``before``), or ``None``."""
    newest = newest_batch(spark, counts_root, ARCHIVE_COUNTS, before)
    return None if newest is None else read_batch(spark, counts_root, ARCHIVE_COUNTS, newest).first()


def archive_exceeded(spark: SparkSession, archive_root: str) -> bool:
    prior = _newest_counts(spark, f"{archive_root}/_counts")
    return bool(prior is not None and prior.exceeded)


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archived rows with the arrival second of their batch."""
    raw = spark.read.option("basePath", archive_root).text(f"{archive_root}/batch=*")
    rows = raw.select(F.from_json("value", "seq bigint, posted_at timestamp, text string", JSON_OPTIONS).alias("r"), "batch")
    return rows.select("r.seq", "r.posted_at", "r.text", F.timestamp_seconds(F.col("batch").cast("long")).alias("batch_second"))
