"""A warehouse folder holds one Parquet table per name: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def set_aside(rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write rows that a job cannot use to a quarantine table (by default a new
    folder under the shared checkpoint folder) and return them as stored."""
    path = path or scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filter pushdown reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))
