"""Reports that a running stream emits: the top keys of each second, and running totals.

A micro-batch only reads what it needs: the counts of one window, or the totals
that the batch before left.  All outputs are keyed by batch id, so a batch that
runs again after a failure between its writes replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import windows
from quarry.streaming.batches import BATCH_COL, newest_batch, read_batch, read_batches, write_batch
from quarry.streaming.common import for_each_batch

PROGRESS = "reported bigint, newest bigint"
RUNNING = "s bigint, posts bigint, total_chars bigint, max_chars bigint"


@dataclass(frozen=True)
class LiveTop:
    """Every second, the ``k`` values of ``key`` counted most over the last ``window`` seconds.

    Counts per second are stored by hour under ``<root>/panes`` and the reports
    under ``<root>/top``.  A tick is reported once, by the first batch whose
    newest row is ``patience`` seconds past it.  Rows that come later still
    count, at the ticks not yet reported.
    """

    key: str
    count_name: str
    window: int = 300
    k: int = 10
    patience: int = 0

    def start(
        self, stream: DataFrame, counted: Callable[[DataFrame], DataFrame], root: str, checkpoint: str,
        trigger: dict | None = None,
    ) -> StreamingQuery:
        """Run the report over ``stream``; ``counted`` gives a batch's ``key, s, n`` (rows per arrival second)."""

        def step(batch: DataFrame, batch_id: int) -> None:
            spark, seen = batch.sparkSession, Observation()
            panes = counted(batch).withColumn("hour", F.expr("s div 3600"))
            panes = panes.observe(seen, F.min("s").alias("oldest"), F.max("s").alias("newest"))
            write_batch(panes, f"{root}/panes", batch_id, within=["hour"])
            oldest, newest = seen.get["oldest"], seen.get["newest"]
            if newest is not None:
                before = self._progress(spark, root, batch_id)
                reported, latest = before or (oldest, newest)
                latest = max(latest, newest)
                self._report(spark, root, batch_id, reported, latest - self.patience, latest)

        return for_each_batch(stream, step, checkpoint, trigger)

    def settle(self, spark: SparkSession, root: str) -> None:
        """Report the ticks that the last rows still count at, once no more rows come."""
        before, last = self._progress(spark, root), newest_batch(spark, f"{root}/progress", PROGRESS)
        if before is not None:
            self._report(spark, root, last + 1, before[0], before[1] + self.window, before[1])

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """All reports so far: ``tick, rank``, the key and its count."""
        return read_batches(spark, f"{root}/top", self._schema()).drop(BATCH_COL)

    def _schema(self) -> str:
        return f"tick timestamp, rank int, {self.key} string, {self.count_name} bigint"

    def _progress(self, spark: SparkSession, root: str, before: int | None = None) -> tuple[int, int] | None:
        """Last reported tick and newest second of the batches before."""
        last = newest_batch(spark, f"{root}/progress", PROGRESS, before)
        return None if last is None else tuple(read_batch(spark, f"{root}/progress", PROGRESS, last).first())[:2]

    def _report(self, spark: SparkSession, root: str, batch_id: int, after: int, upto: int, newest: int) -> None:
        """Write the ticks after ``after`` up to ``upto``, which count seconds from ``after - window`` on."""
        if upto > after:
            hours = ",".join(str(hour) for hour in range((after - self.window) // 3600, upto // 3600 + 1))
            panes = (
                spark.read.schema(f"{self.key} string, s bigint, n bigint, hour bigint, {BATCH_COL} bigint")
                .option("basePath", f"{root}/panes")
                .parquet(f"{root}/panes/hour={{{hours}}}")
                .where((F.col("s") > after - self.window) & (F.col("s") < upto) & (F.col(BATCH_COL) <= batch_id))
            )
            top = windows.top_k_sliding(panes, self.key, self.window, self.k, count_name=self.count_name)
            tick = F.unix_seconds("tick")
            write_batch(top.where((tick > after) & (tick <= upto)), f"{root}/top", batch_id)
        write_batch(spark.createDataFrame([(max(after, upto), newest)], PROGRESS), f"{root}/progress", batch_id)


def running_lengths(
    stream: DataFrame, counted: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish totals since the stream began after each batch, a row per second in it.

    ``counted`` gives a batch's ``s, posts, total_chars, max_chars``.  A batch
    goes on from the last totals published.  Rows of an earlier second than
    those count at that second, which is then published anew.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, counted(batch)
        last = newest_batch(spark, root, RUNNING, before=batch_id)
        if last is not None:
            if rows.isEmpty():
                return
            before = read_batch(spark, root, RUNNING, last).drop(BATCH_COL).orderBy(F.desc("s")).first()
            rows = rows.withColumn("s", F.greatest("s", F.lit(before["s"]))).union(spark.createDataFrame([before], RUNNING))
        per_second = rows.groupBy("s").agg(
            F.sum("posts").alias("posts"), F.sum("total_chars").alias("total_chars"), F.max("max_chars").alias("max_chars")
        )
        totals = windows.cumulative_totals(per_second, ["posts", "total_chars"], ["max_chars"])
        write_batch(totals.select("s", "posts", "total_chars", "max_chars"), root, batch_id)

    return for_each_batch(stream, step, checkpoint, trigger)


def published_lengths(spark: SparkSession, root: str) -> DataFrame:
    """``second, posts, total_chars, mean_chars, max_chars`` as last published for each second."""
    # Totals only grow, so the largest are the last.
    latest = read_batches(spark, root, RUNNING).groupBy("s").agg(
        *(F.max(c).alias(c) for c in ("posts", "total_chars", "max_chars"))
    )
    return latest.select(
        F.timestamp_seconds("s").alias("second"), "posts", "total_chars",
        F.expr("total_chars div posts").alias("mean_chars"), "max_chars",
    )
