"""Writing and reading outputs keyed by micro-batch id."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
_BATCH_DIR = re.compile(r"/batch_id=(\d+)/")


def write_batch(
    df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", coalesce: int | None = None, within: list[str] = ()
) -> None:
    """Write one micro-batch's rows under ``root/batch_id=<id>``, replacing
    only that folder, so a replayed batch leaves one copy.  ``within`` names
    columns whose values are folders around it."""
    out = df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
    if coalesce:
        out = out.coalesce(coalesce)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, BATCH_COL)
        .format(fmt)
        .save(root)
    )


def read_batches(spark: SparkSession, root: str, schema: str, fmt: str = "parquet", before: int | None = None) -> DataFrame:
    """All batch outputs under ``root`` (optionally only ids below ``before``).

    A missing root reads as an empty table with ``schema`` plus the batch id.
    """
    full = f"{schema}, {BATCH_COL} bigint"
    try:
        df = spark.read.schema(full).format(fmt).load(root)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df


def batch_ids(spark: SparkSession, root: str, schema: str, fmt: str = "parquet") -> list[int]:
    """The batch ids that wrote rows under ``root``, ascending, taken from the
    file listing alone (no data is read)."""
    files = read_batches(spark, root, schema, fmt).inputFiles()
    return sorted({int(m.group(1)) for f in files if (m := _BATCH_DIR.search(f))})


def read_batch(spark: SparkSession, root: str, schema: str, batch_id: int, fmt: str = "parquet") -> DataFrame:
    """The rows one batch wrote.  Only its own folder is listed and read."""
    rows = read_batches(spark, f"{root}/{BATCH_COL}={batch_id}", schema, fmt)
    return rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))


def newest_batch(spark: SparkSession, root: str, schema: str, before: int | None = None) -> int | None:
    """The newest batch id that wrote rows under ``root``, or ``None``.

    With ``before`` only smaller ids count.  Batches follow each other, so the
    one just before is looked up first; all folders are listed only without it.
    """
    if before and read_batch(spark, root, schema, before - 1).inputFiles():
        return before - 1
    return max((i for i in batch_ids(spark, root, schema) if before is None or i < before), default=None)
