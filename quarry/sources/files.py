"""Batch file formats: text lines, CSV, multi-line JSON and Avro.

Every reader returns a DataFrame with a fixed schema.  Malformed values become
NULL instead of failing the job (CSV ``PERMISSIVE`` mode, strict casts).
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.strings import parse_long, split_keep_leading
from quarry.operators.tables import conform

#: Characters that a path given to a reader would take as a pattern.
_GLOB_MARK = re.compile(r"[][{}*?\\]")

# Avro ships with Spark as an external module; the short name "avro" is not
# registered in every distribution, the implementing class always is.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# JSON written by these jobs keeps timestamp microseconds and NULL fields.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}

FRIENDS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("friends_count", T.IntegerType()),
    ]
)

RATINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

# Avro record of a vehicle: name and color are required strings, model is an
# int with default 0 (the value a reader sees when the field is absent).
VEHICLE_AVRO_SCHEMA = """{
  "type": "record",
  "name": "vehicle",
  "fields": [
    {"name": "name", "type": "string"},
    {"name": "color", "type": "string"},
    {"name": "model", "type": "int", "default": 0}
  ]
}"""

# The same record as written when ``model`` is the partition column: the
# partition value lives in the folder name, not in the files.
VEHICLE_AVRO_WRITE_SCHEMA = """{
  "type": "record",
  "name": "vehicle",
  "fields": [
    {"name": "name", "type": "string"},
    {"name": "color", "type": "string"}
  ]
}"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); blank lines kept; LF, CR and CRLF all end a line."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as text lines (LF-terminated)."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_csv_typed(
    spark: SparkSession, path: str | list[str], schema: T.StructType, header: bool = False, multi_line: bool = False
) -> DataFrame:
    """CSV with a declared schema; a field that does not fit its type reads as NULL.

    Spaces around unquoted values are kept (the reader does not trim), and an
    empty field is NULL.  Files are split across tasks unless ``multi_line``
    is set for inputs whose quoted fields hold line breaks (then each file is
    read by one task).
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        mode="PERMISSIVE",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=multi_line,
    )


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header row; column names from the header, every column a string."""
    return spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=multi_line,
    )


def read_csv_by_name(
    spark: SparkSession, path: str, schema: T.StructType, renamed: dict[str, str] | None = None
) -> DataFrame:
    """CSV files that each have their own header line, as one table of ``schema``.

    Columns are matched by header name, never by position: unknown ones are
    dropped, missing ones are NULL.  ``renamed`` maps header names to column
    names.  Of columns with the same name in one file the first counts.  Files
    without any line give no rows.

    One job reads the first line of each file; files with the same header are
    then scanned together, so there are as many scans as layouts.
    """
    place = F.col("_metadata.file_path")
    headers = (
        spark.read.text(path)
        .where("_metadata.file_block_start = 0")
        .groupBy(place.alias("file"))
        .agg(F.first("value").alias("header"))
        .groupBy("header")
        .agg(F.collect_list(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))).alias("files"))
    )
    known = {field.name: field for field in schema}
    merged = spark.createDataFrame([], schema)
    for row in headers.collect():  # one row per layout
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]), [])
        layout, seen = T.StructType(), set()
        for place, name in enumerate(names):
            name = (renamed or {}).get(name, name)
            if name in known and name not in seen:
                layout.add(known[name])
            else:
                layout.add(f"_dropped_{place}", T.StringType())
            seen.add(name)
        files = [_GLOB_MARK.sub(r"\\\g<0>", file) for file in row["files"]]
        merged = merged.unionByName(conform(read_csv_typed(spark, files, layout, header=True), schema))
    return merged


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """CSV with RFC 4180 quoting; NULL written as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path, header=header)
    )


def read_fields(
    lines: DataFrame,
    casts: list[tuple[str, str]],
    drop_containing: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Pick comma-separated fields by position from raw text lines.

    ``casts`` lists ``(name, type)`` per position; a missing or unreadable
    field gives NULL.  Lines containing ``drop_containing`` anywhere (a header
    word) are dropped first.
    """
    if drop_containing is not None:
        lines = lines.where(~F.col("value").contains(drop_containing))
    parts = split_keep_leading(F.col("value"), delimiter)
    cols = []
    for i, (name, dtype) in enumerate(casts):
        piece = F.get(parts, i)
        if dtype in ("bigint", "long"):
            value = parse_long(piece)
        elif dtype in ("int", "integer"):
            value = parse_long(piece).try_cast("int")
        elif dtype == "double":
            value = F.when(
                piece.rlike(r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"),
                piece.try_cast("double"),
            )
        else:
            value = piece.cast(dtype)
        cols.append(value.alias(name))
    return lines.select(*cols)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Files that each hold one JSON array of objects; one row per element.

    A multi-line file is parsed by one task, so inputs should come as many
    files rather than one huge array.
    """
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_avro(df: DataFrame, path: str, partition_by: list[str] | None = None, avro_schema: str | None = None) -> None:
    """Avro files, optionally partitioned; fails when ``path`` already exists."""
    writer = df.write.format(AVRO).mode("errorifexists")
    if avro_schema is not None:
        writer = writer.option("avroSchema", avro_schema)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """Avro scan with an optional reader schema; partition folders become columns."""
    reader = spark.read.format(AVRO)
    if avro_schema is not None:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)
