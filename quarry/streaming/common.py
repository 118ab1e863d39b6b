"""Starting queries with a checkpoint and a trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.batches import BATCH_COL, read_batch, read_batches, write_batch

# Live jobs fire every second; replays of a finished folder use availableNow.
LIVE = {"processingTime": "1 second"}
REPLAY = {"availableNow": True}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

#: The day of rows without a time.
NO_DAY = "none"


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in two partitions per core, 24 at least.

    Every batch writes files for each partition of each state, however few rows
    changed, so Spark's 200 cost more than the rows.  A number that the session
    names holds, and so does the number in the checkpoint of a restarted query.
    """
    if SHUFFLE_PARTITIONS in spark.conf.getAll:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, max(24, 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet table.  The file sink's commit log together
    with the checkpoint makes the output exactly-once across restarts."""
    return (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or LIVE))
        .start()
    )


def append_new_rows(
    stream: DataFrame, key: list[str], time_col: str, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land one row per ``key``, however late a row or a copy of it arrives.

    Copies share ``time_col``, so a batch is compared only with what other
    batches stored for the same days.  A replayed batch rewrites its own rows.
    Read the table with :func:`landed_rows`.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        write_new_rows(batch, key, time_col, table_path, batch_id)

    return for_each_batch(stream, land, checkpoint, trigger)


def write_new_rows(batch: DataFrame, key: list[str], time_col: str, table_path: str, batch_id: int) -> DataFrame:
    """Store the rows of a batch whose key no other batch has stored, and return them."""
    spark, schema = batch.sparkSession, ", ".join(f"`{name}` {kind}" for name, kind in batch.dtypes)
    day = F.coalesce(F.to_date(time_col).cast("string"), F.lit(NO_DAY))
    rows = batch.dropDuplicates(key).withColumn("day", day)
    # Few, whatever the number of rows; only their folders are listed, however long the stream has run.
    folders = [f"{table_path}/day={row['day']}" for row in rows.select("day").distinct().collect()]
    for folder in folders:
        earlier = read_batches(spark, folder, schema).where(F.col(BATCH_COL) != batch_id).select(*key)
        rows = rows.join(earlier, key, "left_anti")
    write_batch(rows, table_path, batch_id, within=["day"])
    stored = [read_batch(spark, folder, schema, batch_id).select(*batch.columns) for folder in folders]
    return reduce(DataFrame.unionByName, stored, batch.where("false"))


def landed_rows(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The rows of ``schema`` that :func:`append_new_rows` stored; none before the first."""
    return read_batches(spark, table_path, f"{schema}, day string").drop("day", BATCH_COL)


def for_each_batch(stream: DataFrame, fn, checkpoint: str, trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` per micro-batch under a checkpoint."""
    return (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**(trigger or LIVE))
        .start()
    )
