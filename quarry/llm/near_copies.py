"""Near copies by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint falls into segments of 23, 23 and 18 bits.  The perfect
binary Golay code has a codeword within 3 bits of every 23-bit word; words that
differ by 1 bit share the nearest codeword of one of them within 4 bits of the
other, and words that differ by 2 bits share a codeword within 4 bits of both.
Joined keys of two segments therefore find every pair of fingerprints that
differ in up to four bits, whatever the segments these bits lie in:

* at most two of them in the first two segments: one each (both near), or none
  in one of these segments (exact) and two in the other (near);
* else at most one in the third segment: none (exact) and at most two in the
  first or second (near), or one and at most one in the first or second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.tables import decisions, keyed, map_columns, row_key, stored, text_key
from quarry.operators.graph import connected_components
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the [23, 12, 7] Golay code.
GOLAY_GENERATOR = 0b101011100011
SEGMENTS = ((0, 23), (23, 23), (46, 18))

#: Runs of equal keys up to this length are compared pairwise; longer ones by search.
_SHORT_RUN = 32


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the ``width``-word shingles of a text, repeats included.

    Words are lower-cased in A-Z and separated by ASCII white space.  A text
    of fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    shingles = (xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), HASH_SEED) for i in range(count))
    hashes = np.fromiter(shingles, "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 8192):
        part = hashes[start : start + 8192]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` and the signed 64-bit fingerprint ``fp`` of every document."""

    def make():
        def run(doc_id, key, text):
            return {"doc_id": doc_id, "text_key": key, "fp": [fingerprint(t, width) for t in text]}

        return run

    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    return map_columns(rows, "doc_id long, text_key long, fp long", make)


@cache
def nearest_codewords() -> np.ndarray:
    """Number of the nearest Golay codeword of every 23-bit word."""
    numbers = np.arange(4096, dtype=np.int32)
    codewords = np.zeros(4096, np.int32)
    for bit in range(12):
        codewords ^= np.where(numbers >> bit & 1, GOLAY_GENERATOR << bit, 0).astype(np.int32)
    nearest = np.empty(1 << 23, np.int16)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            nearest[codewords ^ sum(1 << b for b in bits)] = numbers
    return nearest


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All codewords within 4 bits of each word, as row numbers and codeword numbers.

    Those are the nearest codewords of the word and of its one-bit changes.
    """
    flips = np.array([0] + [1 << b for b in range(23)], np.int64)
    codes = np.sort(nearest_codewords()[words[:, None] ^ flips], axis=1)
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    rows, columns = np.nonzero(new)
    return rows, codes[rows, columns].astype(np.int64)


def search_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys; fingerprints up to four bits apart share a key."""
    parts = [(fps.view(np.uint64) >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in SEGMENTS]
    centre = [nearest_codewords()[p].astype(np.int64) for p in parts]
    near = [near_codewords(p) for p in parts]
    rows, keys = [], []

    def add(kind: int, at: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        rows.append(at)
        keys.append(kind << 36 | first << 12 | second)

    for kind, (a, b) in enumerate([(0, 1), (2, 0), (2, 1)]):
        (rows_a, codes_a), (rows_b, codes_b) = near[a], near[b]
        add(kind, rows_b, centre[a][rows_b], codes_b)
        other = codes_a != centre[a][rows_a]
        add(kind, rows_a[other], codes_a[other], centre[b][rows_a[other]])
    for kind, (exact, other) in enumerate([(0, 1), (1, 0), (2, 0), (2, 1)], 3):
        at, codes = near[other]
        add(kind, at, parts[exact][at], codes)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fps, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        for start in range(0, len(fps), 8192):
            some = fps[start : start + 8192]
            rows, keys = search_keys(some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(some[rows]), pa.array(ids[start : start + 8192][rows])], ["key", "fp", "id"]
            )


def bits_apart(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits; unsigned, as numpy counts those of the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _linked_run(fps: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of one run of equal keys that connect what is linked in it, one per row at most."""
    ends, roots, rest = [], [], np.arange(len(fps))
    while len(rest):
        queue, members, rest = [rest[0]], [rest[:1]], rest[1:]
        while queue and len(rest):
            near = bits_apart(fps[rest], fps[queue.pop()]) <= max_bits
            found, rest = rest[near], rest[~near]
            queue.extend(found)
            members.append(found)
        group = ids[np.concatenate(members)]
        ends.append(group[group != group.min()])
        roots.append(np.full(len(ends[-1]), group.min()))
    return np.concatenate(ends), np.concatenate(roots)


def _links(keys: np.ndarray, fps: np.ndarray, ids: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within runs of equal keys (sorted): pairs of ids, repeats removed."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    found = []
    short = np.repeat(lengths <= _SHORT_RUN, lengths)
    for apart in range(1, min(_SHORT_RUN, int(lengths.max(initial=0)))):
        at = np.flatnonzero((keys[apart:] == keys[:-apart]) & short[apart:])
        at = at[bits_apart(fps[at], fps[at + apart]) <= max_bits]
        found.append((ids[at], ids[at + apart]))
    for start, length in zip(starts[lengths > _SHORT_RUN], lengths[lengths > _SHORT_RUN], strict=True):
        run = slice(start, start + length)
        found.append(_linked_run(fps[run], ids[run], max_bits))
    pairs = np.concatenate([np.stack(f, axis=1) for f in found]) if found else np.empty((0, 2), np.int64)
    pairs = np.unique(np.sort(pairs, axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints up to ``max_bits`` (at most 4) apart.

    ``distinct`` has each fingerprint once (``fp``) with an ``id``.  Every
    fingerprint gets about fifty keys; those with a common key are compared,
    8 bytes each.  A dense group yields links that connect it, not all its
    pairs, so the number of links stays below the number of keys.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints up to 4 bits apart")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.r_[h, c.to_numpy(zero_copy_only=False)] for h, c in zip(held, batch.columns, strict=True)]
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last run may go on in the next batch
            if last:
                yield _links(*(r[:last] for r in rows), max_bits)
            held = [r[last:] for r in rows]
        if len(held[0]):
            yield _links(*held, max_bits)

    keyed = distinct.select("fp", "id").mapInArrow(_keyed, "key long, fp long, id long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "src long, dst long").distinct()


def near_copy_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints up
    to ``max_bits`` apart.  Null and blank texts share fingerprint zero and are
    linked like any other.  A null ``doc_id`` has no component of its own but
    may get that of equal fingerprints.  Repeated rows come out repeated.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    links = stored(fingerprint_links(distinct.where(F.col("id").isNotNull()), max_bits), "fingerprint-links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    groups = stored(connected_components(ends, links), "fingerprint-groups")
    named = distinct.join(groups, F.col("id") == F.col("node_id"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fp").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one of the smallest id.

    Rows without an id stay only where their group has no other, and of equal
    rows one stays.
    """
    groups = near_copy_groups(docs).select(
        F.coalesce(F.col("component_id").cast("string"), "fingerprint").alias("group"),
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key").alias("row"),
    )
    first = groups.groupBy("group").agg(F.min("row").alias("row")).select("row.*")
    chosen = decisions(first.select(row_key(F.col("text_key")).alias("key")), "kept-of-copies")
    equal = Window.partitionBy("key").orderBy("key")
    kept = keyed(docs).join(chosen, "key", "left_semi").withColumn("number", F.row_number().over(equal))
    return kept.where("number = 1").select("row.*")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document of the corpus."""
    return near_copy_groups(read_table(spark, root, "documents")).drop("text_key")
