"""Requests and the response times that servers report for them, joined as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import weblogs
from quarry.streaming.batches import BATCH_COL, read_batches, write_batch
from quarry.streaming.common import for_each_batch, state_partitions

TIMED_REQUESTS = "seq bigint, arrived_at timestamp, url string, status string, duration_us bigint"

TIME_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("duration_us", T.LongType()),
    ]
)


def live_request_timings(
    lines: DataFrame,
    reports: DataFrame,
    root: str,
    checkpoint: str,
    wait: str = "10 minutes",
    disorder: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each request (``seq``) once, with the response time reported at most ``wait`` before or after it.

    A request is written when its report is there, or without a time when both
    feeds are more than ``wait`` past it.  Re-deliveries, which repeat the time
    of the first, are dropped.  ``disorder`` is how far a row may lie behind the
    newest one of its feed; rows further behind are lost.  State holds only rows
    that may still find a partner.
    """
    requests = (
        weblogs.request_urls(weblogs.parse_access_log(lines))
        .select("seq", "arrived_at", F.col("url_strict").alias("url"), "status")
        .withWatermark("arrived_at", disorder)
        .dropDuplicates(["seq", "arrived_at"])
    )
    times = (
        reports.select(F.col("seq").alias("of_seq"), "reported_at", "duration_us")
        .withWatermark("reported_at", disorder)
        .dropDuplicates(["of_seq", "reported_at"])
    )
    near = F.expr(
        f"seq = of_seq and reported_at >= arrived_at - interval {wait} and reported_at <= arrived_at + interval {wait}"
    )
    timed = requests.join(times, near, "left_outer").select("seq", "arrived_at", "url", "status", "duration_us")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    with state_partitions(lines.sparkSession):
        return for_each_batch(timed, publish, checkpoint, trigger)


def request_timings(spark: SparkSession, root: str, checkpoint: str) -> DataFrame:
    """All requests so far: those written, and those that still wait for a report, without a time.

    The latter are read from the state of the stream's last finished batch.
    """
    written = read_batches(spark, root, TIMED_REQUESTS).drop(BATCH_COL)
    operators = spark.read.format("state-metadata").load(checkpoint)
    join = operators.where(F.col("operatorName") == "symmetricHashJoin").select("operatorId").first()
    if join is None:
        return written
    state = spark.read.format("statestore").option("operatorId", join["operatorId"]).option("joinSide", "left")
    waiting = state.load(checkpoint).select("value.seq", "value.arrived_at", "value.url", "value.status")
    waiting = waiting.join(written, "seq", "left_anti").withColumn("duration_us", F.lit(None).cast("long"))
    return written.unionByName(waiting)
