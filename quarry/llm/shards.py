"""Sharding into contiguous runs of near-equal size that keep equal texts together.

Groups of equal texts are atomic and lie in the order of their hash.  The
smallest capacity with which greedily filled shards hold all groups is found by
binary search, and the shards are cut there.  A group that fills a shard alone
does not set the size of the others: they share the rest evenly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.tables import stored
from quarry.sources.tables import read_table

SHARDS = 8

#: Group ends that the driver looks at in one round of the search.
MOST_ENDS = 100_000

_PART_BITS = 33  # monotonically_increasing_id() has the partition above these bits


def greedy_cuts(ends: np.ndarray, capacity: int, alone: dict[int, int] | None = None) -> list[int]:
    """Ends of shards that each take all groups that fit; stops at a group that fits into none.

    The groups ``alone`` (end by start) have shards of their own, whatever the capacity.
    """
    alone = alone or {}
    cuts, at = [], 0
    while at < ends[-1]:
        if at in alone:
            at = alone[at]
        else:
            most = min([at + capacity, *(start for start in alone if start > at)])
            last = int(np.searchsorted(ends, most, "right")) - 1
            if last < 0 or ends[last] <= at:
                break
            at = int(ends[last])
        cuts.append(at)
    return cuts


def smallest_capacity(ends: np.ndarray, shards: int, alone: dict[int, int] | None = None) -> int:
    """Smallest capacity with which ``shards`` greedy shards reach the last end."""
    low, high = 1, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        cuts = greedy_cuts(ends, middle, alone)
        if cuts and cuts[-1] == ends[-1] and len(cuts) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


#: Returns the last group end in each ``step`` bytes of the windows ``(from, to]``, and whether no end was left out.
EndsWithin = Callable[[list[tuple[int, int]], int], tuple[np.ndarray, bool]]


def smallest_cuts(
    total: int, shards: int, ends_within: EndsWithin, alone: dict[int, int]
) -> tuple[list[int], tuple[int, int] | None]:
    """Greedy cuts at the smallest capacity, and a group that fills a whole shard of it, if there is one.

    With ends at most ``step`` apart from any left out, the capacity found is
    at most ``step`` too large, which leaves one window for each cut; the next
    round looks only there, with finer steps, until all ends in question are
    known.  So the driver sees a bounded number of ends, whatever their total.
    """
    windows, step = [(0, total)], 2 * total
    most = max(MOST_ENDS, 4 * (shards + 1) ** 2)  # windows span up to (shards + 1)^2 steps: each round has finer ones
    while True:
        width = sum(b - a for a, b in windows)
        step = max(1, min(-(-width // most), step // 2))  # windows may keep the width of a large group
        ends, complete = ends_within(windows, step)
        ends = np.union1d(ends, [total, *alone, *alone.values()]).astype(np.int64)
        capacity = smallest_capacity(ends, shards, alone)
        if complete or step == 1:
            tighter = [0, *greedy_cuts(ends, capacity - 1, alone)]
            full = None if tighter[-1] == total else (tighter[-1], tighter[-1] + capacity)
            return greedy_cuts(ends, capacity, alone), full
        # One byte less than the step, as the last round also tries one byte less than the capacity.
        lower, upper = greedy_cuts(ends, capacity - step - 1, alone), greedy_cuts(ends, capacity + step, alone)
        lower += [lower[-1] if lower else 0] * (len(upper) - len(lower))
        spans = sorted((max(0, a - step), min(total, b)) for a, b in zip(lower, upper, strict=False))
        windows = []
        for a, b in spans:
            if windows and a <= windows[-1][1]:
                windows[-1] = (windows[-1][0], max(b, windows[-1][1]))
            else:
                windows.append((a, b))


def minimax_cuts(total: int, shards: int, ends_within: EndsWithin) -> list[int]:
    """Ends of ``shards`` contiguous shards whose largest is as small as possible; fewer only if there are fewer groups.

    A group as large as the capacity has a shard to itself in any solution.
    The stretches between such groups share the other shards, and the same
    search spreads each of them over its share.  Shards that are still unused
    halve the largest ones.
    """

    def spread(first: int, last: int, count: int) -> list[int]:
        def inside(windows, step):
            ends, complete = ends_within([(first + a, first + b) for a, b in windows], step)
            return ends - first, complete

        return [first + end for end in minimax_cuts(last - first, count, inside)]

    alone: dict[int, int] = {}
    cuts, full = smallest_cuts(total, shards, ends_within, alone)
    while full:
        alone[full[0]] = full[1]
        cuts, full = smallest_cuts(total, shards, ends_within, alone)

    if alone:
        stretches = zip([0, *sorted(alone.values())], [*sorted(alone), total], strict=True)
        share = {(a, b): sum(a < cut <= b for cut in cuts) for a, b in stretches if a < b}
        for _ in range(shards - len(cuts) if share else 0):
            share[max(share, key=lambda part: (part[1] - part[0]) / share[part])] += 1
        cuts = sorted([*alone.values(), *(end for (a, b), count in share.items() for end in spread(a, b, count))])

    whole = set(alone.items())
    while len(cuts) < shards:
        parts = [part for part in zip([0, *cuts], cuts, strict=False) if part not in whole]
        if not parts:
            break
        first, last = max(parts, key=lambda part: part[1] - part[0])
        halves = spread(first, last, 2)
        if len(halves) == 1:
            whole.add((first, last))
        cuts = sorted({*cuts, *halves})
    return cuts


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the UTF-8 length of the text plus 1.  Shards are near equal in
    bytes, as far as groups of equal texts allow; there are fewer than
    ``shards`` only if there are fewer groups.  ``slot`` numbers the rows of a
    shard from 0.  Null and empty texts are equal; repeated rows keep places of
    their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    rows = stored(rows, "shard-rows")
    # Ordered by range, so that a large group spreads over several partitions.
    ordered = rows.repartitionByRange("text_key", "doc_id").sortWithinPartitions("text_key", "doc_id")
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("at", _PART_BITS)

    groups = ordered.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.min("at").alias("at"))
    groups = groups.select("at", "bytes", part.alias("part"))
    bytes_before = _totals_before(groups.groupBy("part").agg(F.sum("bytes").alias("n")), "bytes_before")
    inside = F.sum("bytes").over(Window.partitionBy("part").orderBy("at"))
    groups = stored(
        groups.withColumn("inside", inside).join(bytes_before, "part").select(
            "at", (F.col("bytes_before") + F.col("inside")).alias("end")
        ),
        "shard-groups",
    )
    total = groups.agg(F.max("end")).first()[0]
    firsts = [0]
    if total:

        def ends_within(windows, step):
            inside = F.lit(False)
            for a, b in windows:
                inside = inside | ((F.col("end") > a) & (F.col("end") <= b))
            last = groups.where(inside).groupBy(F.expr(f"end div {step}")).agg(F.max("end"), F.count(F.lit(1)))
            found = last.collect()
            return np.array([r[1] for r in found], np.int64), all(r[2] == 1 for r in found)

        cuts = minimax_cuts(int(total), shards, ends_within)
        # The first row after each cut: as many figures as shards.
        starts = groups.agg(*(F.min(F.when(F.col("end") > c, F.col("at"))).alias(f"c{c}") for c in cuts[:-1] or [total]))
        firsts += [at for at in starts.first() if at is not None]

    rows_before = _totals_before(ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")), "rows_before")
    place = F.col("rows_before") + F.col("at").bitwiseAND((1 << _PART_BITS) - 1)
    placed = ordered.withColumn("part", part).join(stored(rows_before, "shard-parts"), "part").withColumn("row", place)
    begin = placed.where(F.col("at").isin(firsts)).select("at", "row").collect() if total else []
    row_at = {r["at"]: r["row"] for r in begin}
    shard, first_row = F.lit(0), F.lit(0).cast("long")
    for number, at in enumerate(firsts[1:], 1):
        shard = F.when(F.col("at") >= at, number).otherwise(shard)
        first_row = F.when(F.col("at") >= at, F.lit(row_at[at]).cast("long")).otherwise(first_row)
    return placed.select(
        "doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), (F.col("row") - first_row).alias("slot")
    )


def _totals_before(parts: DataFrame, name: str) -> DataFrame:
    """Sum of ``n`` over the partitions before each one; a row per partition."""
    return parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias(name))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document of the corpus, by bytes."""
    return sharded(read_table(spark, root, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
