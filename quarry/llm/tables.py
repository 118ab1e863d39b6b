"""Shared helpers: stored intermediates and per-batch Python over whole rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage at an expensive step: later branches, retries and lost
    executors read the files instead of computing the step again, and the
    optimizer knows the real size of the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Recent:
    """A bounded memory of results by key, in ``known``.

    Beyond ``limit`` keys a new generation begins; results of the last one that
    are asked for again move on to it, and the rest is forgotten with the next.
    """

    def __init__(self, limit: int) -> None:
        self.limit, self.known, self.last = limit, {}, {}

    def missing(self, keys: set) -> set:
        """Those of ``keys`` to work out and put into ``known``, which has all others."""
        if len(self.known) > self.limit:
            self.last, self.known = self.known, {}
        missing = set()
        for key in keys.difference(self.known):
            if key in self.last:
                self.known[key] = self.last[key]
            else:
                missing.add(key)
        return missing


def text_key() -> Column:
    """Hash of ``text``, which tells apart rows that share an id or have none."""
    return F.xxhash64("text")


def row_key(text: Column | None = None, *same: str) -> Column:
    """Tells documents apart by id, if any, text (or the ``text_key`` given) and the string columns ``same``."""
    parts = [F.col("doc_id").cast("string"), (text_key() if text is None else text).cast("string")]
    if same:
        parts.append(F.xxhash64(*(F.coalesce(name, F.lit("\0")) for name in same)).cast("string"))
    return F.concat_ws(":", *parts)


def keyed(docs: DataFrame, *same: str) -> DataFrame:
    """``key``, the :func:`row_key`, and ``row``, all columns of a document in a struct, where no name can clash."""
    return docs.select(row_key(None, *same).alias("key"), F.struct(*docs.columns).alias("row"))


def decisions(keys: DataFrame, name: str) -> DataFrame:
    """Decisions by ``key``, stored, to join to :func:`keyed` documents.

    The join shuffles both sides at every size: nothing bounds the number of
    decisions, so they are never broadcast, and long texts are not sorted.
    """
    return stored(keys, name).hint("shuffle_hash")


def without(docs: DataFrame, rows: DataFrame, *same: str) -> DataFrame:
    """``docs`` less those with the ``doc_id``, ``text_key`` and columns ``same`` of one of ``rows``."""
    out = decisions(rows.select(row_key(F.col("text_key"), *same).alias("key")), "left-out")
    return keyed(docs, *same).join(out, "key", "left_anti").select("row.*")


def map_columns(
    df: DataFrame, schema: str | StructType, make: Callable[[], Callable[..., dict]], rows: int = 256
) -> DataFrame:
    """Map the columns of ``df`` to new columns in Python, a few rows at a time.

    ``make`` runs once per task and returns a function from the input columns
    (Python lists) to a dict of output columns; the output may have another
    number of rows.  ``rows`` bounds how many rows are Python objects at once.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = function(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, target)
