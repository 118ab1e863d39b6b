"""Documents packed into training sequences of a fixed number of tokens.

A sequence is filled by minimum bin slack: with the longest piece left in it, a
subset-sum search over the lengths still available (the sums that can be reached
are the bits of a number) finds the combination that leaves the least room, which
is then taken away.  Pieces of one length are alike, so only the number of pieces
of each length matters.  That table has one row per length, whatever the size of
the corpus, and a combination is used as often as it is available at once.

Pieces are then numbered per length, and ranges of those numbers go to the
sequences.  Only lengths and numbers are shuffled, never token ids.

Texts longer than a sequence are cut into full pieces and a rest; others stay
whole.  A null text has the end id only.  Rows that share an id stay apart.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quarry.llm.tables import stored
from quarry.llm.token_blocks import END_OF_DOCUMENT, word_encoder
from quarry.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length int, part int, number long, ids binary"

#: Which numbers of a length go where: ``each`` of them to a sequence, from ``sequence`` on, at ``place``.
RANGES = "length int, first long, until long, sequence long, each long, place long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Token ids (binary, unsigned 32-bit) of all documents in pieces of at most ``capacity``.

    ``number`` counts the earlier pieces of the same length in the same ``part``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    arrow, end = to_arrow_schema(StructType.fromDDL(PIECES)), END_OF_DOCUMENT.to_bytes(2, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [np.frombuffer(raw + end, "<u2") for raw in encoder.encode(rows.column("text").to_pylist())]
                pieces = [(row, start) for row, found in enumerate(ids) for start in range(0, len(found), capacity)]
                lengths = np.array([min(capacity, len(ids[row]) - start) for row, start in pieces], np.int64)
                number = np.empty(len(pieces), np.int64)
                for i, length in enumerate(lengths.tolist()):
                    number[i] = seen[length]
                    seen[length] += 1
                raw = [ids[row][start : start + capacity].astype("<u4").tobytes() for row, start in pieces]
                row, start = np.array(pieces, np.int64).T
                columns = [
                    rows.column("doc_id").take(pa.array(row)), start // capacity, start, lengths,
                    np.full(len(pieces), part), number, raw,
                ]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c).cast(f.type) for c, f in zip(columns, arrow, strict=True)],
                    schema=arrow,
                )

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(named.mapInArrow(cut, PIECES), "token-pieces")


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, and how many of each, with the largest sum up to ``room``.

    ``lengths`` ascends.  Long pieces are tried first, so short ones are kept for
    later where long ones fill the room as well.
    """
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        count, times = min(counts[length], room // length), 1
        while count > 0:  # 1, 2, 4, ... pieces together stand for any number of them
            times = min(times, count)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            count, times = count - times, 2 * times
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which combination of lengths until no piece is left."""
    left, lengths, plan = dict(counts), sorted(counts), []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        chosen = fullest(lengths, left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // count for length, count in chosen.items())
        plan.append((times, chosen))
        for length, count in chosen.items():
            left[length] -= times * count
            if not left[length]:
                lengths.remove(length)
    return plan


def _ranges(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of :data:`RANGES` for a plan."""
    rows, taken, sequence = [], {}, 0
    for times, chosen in plan:
        place = 0
        for length, count in chosen.items():
            first = taken.get(length, 0)
            taken[length] = first + times * count
            rows.append((length, first, taken[length], sequence, count, place))
            place += length * count
        sequence += times
    return rows


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` is a stored table with at least ``length, part, number`` of
    :func:`token_pieces`; its other columns stay as they are.
    """
    spark = pieces.sparkSession
    per_part = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    totals = per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()  # a row per length
    plan = fill_sequences({row["length"]: row["n"] for row in totals}, capacity)
    ranges = spark.createDataFrame(_ranges(plan), RANGES).withColumnRenamed("length", "of_length")
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    before = per_part.select("part", "length", earlier.alias("before"))
    numbered = pieces.join(before.hint("merge"), ["part", "length"]).withColumn("at", F.col("number") + F.col("before"))
    # The number of ranges depends on the number of lengths, not on that of pieces.
    found = numbered.join(
        F.broadcast(ranges), (F.col("length") == F.col("of_length")) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("until"))
    )
    here = F.col("at") - F.col("first")
    return found.select(
        *(numbered[c] for c in pieces.columns),
        (F.col("sequence") + F.expr("(at - first) div each")).alias("sequence_id"),
        (F.col("place") + here % F.col("each") * F.col("length")).alias("offset"),
    )


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids, lengths``: the token ids of each sequence and whose they are."""
    piece = F.struct("offset", "ids", "doc_id", "length")
    return placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("p")).select(
        "sequence_id",
        F.unhex(F.array_join(F.transform("p.ids", F.hex), "")).alias("ids"),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.length").alias("lengths"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 4096 tokens, with a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer_file)
    placed = packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )
