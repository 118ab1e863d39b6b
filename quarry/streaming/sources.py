"""Streaming sources: watched folders of files and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.weblogs import event_time
from quarry.session import ensure_checkpoint_dir, use_utc

ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

POST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

# Records as a message-topic source delivers them: key and value as bytes.
KEYED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files of a watched folder, oldest first, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plain text lines of new files; ``arrived_at`` is the processing time."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.current_timestamp().alias("arrived_at"), F.col("value").alias("line"))


def stream_log_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text log files, for all log jobs: ``file, block, arrived_at, line``.

    ``arrived_at`` is the time that the line itself gives, and null if it gives
    none or one that lies over a day after its file was written.  A file may be
    read in several blocks; :func:`number_lines` puts them together.  File names
    must not hold any of ``[]{}*?``: Spark takes them for patterns and reads the
    other files of the batch twice.
    """
    use_utc(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    logged = event_time(F.regexp_extract("value", r"\[[^\]]*\]", 0), use_offset=True)
    latest = F.col("_metadata.file_modification_time") + F.expr("interval 1 day")
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(logged <= latest, logged).alias("arrived_at"),
        F.col("value").alias("line"),
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Rows of :func:`stream_log_text` with ``seq``, the place of each line in its file from 0.

    However often a file is read, and in whatever blocks, a line keeps its
    number.  One task reads a block from start to end, so only the number of
    lines in the blocks before is added.  Rows that have a ``seq`` are returned
    as they are.
    """
    if "seq" in batch.columns:
        return batch
    ensure_checkpoint_dir(batch.sparkSession)
    # Written once, so that both uses below see the same blocks.
    lines = batch.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    blocks = lines.groupBy("file", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    numbered = lines.join(blocks, ["file", "block"]).withColumn("seq", F.col("_before") + F.col("_at") - F.col("_first"))
    return numbered.select("file", "seq", "arrived_at", "line")


def stream_keyed_records(
    spark: SparkSession,
    path: str | None = None,
    topic: str = "first_topic",
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keyed records of ``topic`` with key and value decoded as UTF-8 strings.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and so on) this
    subscribes to the topic from the latest offsets; otherwise ``path`` is a
    folder of Parquet files holding records in the topic source's shape.
    """
    if kafka_options is not None:
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", "latest")
            .options(**kafka_options)
            .load()
        )
    else:
        raw = stream_files(spark, path, KEYED_RECORD_SCHEMA, "parquet", max_files_per_trigger)
        raw = raw.where(F.col("topic") == topic)
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
