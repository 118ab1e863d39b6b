"""A trie of the turns that conversations begin with, from range shards.

Each turn is a digest of its role and text, and a conversation is the row of its
digests.  Conversations are dealt out by ranges of these rows, ids included, so
that even one sequence held by many conversations spreads over shards.  A shard
encodes its digests as small numbers and grows a ternary search tree: a node has
links to a lower, a higher and a following turn.  Sequences go in median first,
which keeps the links of each level balanced.  One pass over the nodes, children
first, adds up members, leaves and savings.

Only nodes on the first or last path of a shard can occur in others.  Their
figures are sums, so they are added up over the shards, less what two neighbours
both counted: the nodes common to the last path of one and the first of the next.

Null roles and texts are empty.  Turns are ordered by ``turn``, nulls first, ties
by role and then by digest; repeated rows are repeated turns.  Rows without a
``conv_id`` belong to no conversation and are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quarry.llm.tables import stored

#: Bytes of a turn's digest; two of 10^10 turns agree by chance in under one of 10^18 corpora.
DIGEST = 16

#: Turns in the tree of one shard, if no single conversation has more.
SHARD_TURNS = 100_000

#: Most ids in one row of the conversations that end at a node.
END_IDS = 1_000

SHARD_NODES = (
    "part int, shard int, node binary, parent binary, depth long, chars long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_chars long, on_first boolean, on_last boolean, ends array<long>"
)


class PrefixTrie(NamedTuple):
    """``nodes``: ``node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars``
    (``conv_id`` is the smallest of the members); ``ends``: ``node, conv_ids``, the ascending ids of conversations
    that end there, at most a thousand to a row."""

    nodes: DataFrame
    ends: DataFrame


class TernaryTree:
    """Sequences of numbers, a node for each distinct beginning; node 0 is the empty one."""

    def __init__(self) -> None:
        self.code, self.lower, self.higher, self.follow = [-1], [0], [0], [0]
        self.parent, self.depth, self.chars = [-1], [0], [0]

    def _new(self, code: int, parent: int, chars: int) -> int:
        for values, value in (
            (self.code, code), (self.lower, 0), (self.higher, 0), (self.follow, 0),
            (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.chars, chars),
        ):
            values.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int], chars: list[int]) -> int:
        """The node of the whole sequence, made with those before it where missing."""
        at = 0
        for code, size in zip(codes, chars, strict=True):
            links, link, node = self.follow, at, self.follow[at]
            while node and self.code[node] != code:
                links = self.lower if code < self.code[node] else self.higher
                link, node = node, links[node]
            if not node:
                node = links[link] = self._new(code, at, size)
            at = node
        return at


def _median_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle of each range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _shard(part: int, shard: int, paths: list[bytes], chars: list[list[int]], ids: list[int]) -> dict[str, list]:
    """Columns of :data:`SHARD_NODES` for conversations sorted by path and id."""
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    turns = {i: [paths[i][at : at + DIGEST] for at in range(0, len(paths[i]), DIGEST)] for i in starts}
    digests = sorted(set(chain.from_iterable(turns.values())))
    codes = {digest: code for code, digest in enumerate(digests)}
    tree, end_of = TernaryTree(), {}
    for i in _median_first(len(starts)):
        start = starts[i]
        end_of[start] = tree.insert([codes[digest] for digest in turns[start]], chars[start])

    count = len(tree.code)
    members, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    least: list[int | None] = [None] * count
    ends: list[list[int]] = [[] for _ in range(count)]
    for start, stop in zip(starts, [*starts[1:], len(paths)], strict=True):
        node = end_of[start]
        ends[node], members[node], least[node] = ids[start:stop], stop - start, ids[start]
    for node in range(count - 1, -1, -1):  # children were made after their parents
        if not children[node]:
            leaves[node] = 1
        saved[node] += (members[node] - 1) * tree.chars[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])

    names = [b""]
    for node in range(1, count):
        names.append(hashlib.sha256(names[tree.parent[node]] + digests[tree.code[node]]).digest()[:DIGEST])
    edges = []
    for at in (starts[0], starts[-1]):
        node, path = end_of[at], {0}
        while node:
            path.add(node)
            node = tree.parent[node]
        edges.append(path)
    shared = edges[0] | edges[1]
    return {
        "part": [part] * count,
        "shard": [shard] * count,
        "node": names,
        "parent": [names[p] if p >= 0 else None for p in tree.parent],
        "depth": tree.depth,
        "chars": tree.chars,
        "conv_id": least,
        "parent_conv_id": [None if p < 0 or p in shared else least[p] for p in tree.parent],
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_chars": saved,
        "on_first": [node in edges[0] for node in range(count)],
        "on_last": [node in edges[1] for node in range(count)],
        "ends": ends,
    }


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``path, conv_id, chars``: the digests of a conversation's turns, joined, and the length of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)  # the length tells role and text apart
    turn = F.struct(
        "turn", role.alias("role"), F.substring(F.sha2(said.cast("binary"), 256), 1, 2 * DIGEST).alias("digest"),
        F.length(text).alias("chars"),
    )
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    found = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list("t")).alias("t"))
    return found.select(F.unhex(F.array_join("t.digest", "")).alias("path"), "conv_id", F.col("t.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name ids that belong too, also without any turn.
    ``saved_chars`` adds up, over a node and all below it, the characters of
    the last text times the members but one: what storing them once saves.
    """
    arrow = to_arrow_schema(StructType.fromDDL(SHARD_NODES))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        paths, chars, ids = [], [], []

        def nodes() -> Iterator[pa.RecordBatch]:
            yield from pa.Table.from_pydict(_shard(part, shard, paths, chars, ids), schema=arrow).to_batches(10_000)

        for batch in batches:
            for path, conv_id, lengths in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size and size + len(lengths) > SHARD_TURNS:
                    yield from nodes()
                    paths, chars, ids, shard, size = [], [], [], shard + 1, 0
                paths.append(path)
                chars.append(lengths)
                ids.append(conv_id)
                size += len(lengths) + 1
        if paths:
            yield from nodes()

    order = ["path", "conv_id"]
    ranges = stored(_paths(turns, conversations), "conversation-paths").repartitionByRange(*order)
    grown = stored(ranges.sortWithinPartitions(*order).mapInArrow(grow, SHARD_NODES), "shard-nodes")
    runs = F.transform(
        F.sequence(F.lit(1), F.size("ends"), F.lit(END_IDS)), lambda first: F.slice("ends", first, END_IDS)
    )
    ends = grown.where(F.size("ends") > 0).select("node", F.explode(runs).alias("conv_ids"))
    return PrefixTrie(_merged(grown), ends)


def _counted_twice(edges: DataFrame) -> DataFrame:
    """What to add for nodes that the last path of a shard shares with the first of the next."""
    after = F.lead(F.struct("part", "shard")).over(Window.orderBy("part", "shard"))  # a row per shard
    later = edges.where("depth = 0").select("part", "shard", after.alias("next"))
    last = edges.where("on_last").join(later, ["part", "shard"]).select(
        "next", "node", "depth", "chars", (F.col("n_children") == 0).cast("long").alias("leaf")
    )
    first = edges.where("on_first").select(F.struct("part", "shard").alias("next"), "node")
    from_end = Window.partitionBy("next").orderBy(F.desc("depth"))
    # Both shards took a node's text off once, counted it as a child, and the first may have seen a leaf.
    return last.join(first, ["next", "node"]).select(
        "node",
        F.sum("chars").over(from_end).alias("saved_chars"),
        (-F.sum("leaf").over(from_end)).alias("n_leaves"),
        F.when(F.row_number().over(from_end) > 1, -1).otherwise(0).cast("long").alias("n_children"),
    )


def _merged(grown: DataFrame) -> DataFrame:
    """Nodes of all shards, each once."""
    figures = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    inner = grown.where("not on_first and not on_last")
    edges = grown.where("on_first or on_last").drop("ends", "parent_conv_id")
    twice = _counted_twice(edges)
    merged = stored(
        edges.unionByName(twice, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
             *(F.sum(c).alias(c) for c in figures)),
        "shared-nodes",
    )
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    columns = ["node", "conv_id", "depth"]
    known = inner.where("parent_conv_id is not null").select(*columns, "parent_conv_id", *figures)
    open_ends = inner.where("parent_conv_id is null").select(*columns, "parent", *figures)
    below = open_ends.unionByName(merged).join(parents, "parent", "left")
    return known.unionByName(below.select(*columns, F.col("of_parent").alias("parent_conv_id"), *figures))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids that end at a node, ascending and comma-joined.

    The ids of a node pass through one task, in order, but are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            for here, conv_ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                said = ",".join(map(str, conv_ids.as_py())).encode()
                if here == node:
                    sha.update(b"," + said)
                    continue
                if sha:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})
                node, sha = here, hashlib.sha256(said)
        if sha:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})

    ordered = ends.repartition("node").sortWithinPartitions("node", F.col("conv_ids")[0])
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, each with the digest of the conversations that end there."""
    trie = prefix_trie(turns, conversations)
    return trie.nodes.join(ends_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
