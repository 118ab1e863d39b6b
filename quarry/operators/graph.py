"""Co-appearance graph: adjacency parsing, degrees, names, reachability,
components and random-walk ranking.

Input is text lines ``node neighbour neighbour ...``; a node can head many
lines.  Iterative algorithms are rounds of joins and aggregations; each round
is checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.functions.strings import nonblank_tokens, parse_long, split_keep_leading, strip_low, utf16_length
from quarry.session import ensure_checkpoint_dir


def parse_adjacency(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per valid line: ``node_id``, ``neighbours`` (token count after
    the first), ``line_chars`` (UTF-16 length minus one) and the raw
    ``tokens`` after the first.  Lines without tokens or whose first token is
    not a 64-bit integer are skipped."""
    tokens = nonblank_tokens(col)
    parsed = lines.select(
        tokens.alias("_t"),
        (utf16_length(col) - 1).cast("int").alias("line_chars"),
    ).select(
        parse_long(F.get(F.col("_t"), 0)).alias("node_id"),
        (F.size("_t") - 1).cast("int").alias("neighbours"),
        "line_chars",
        F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))).alias("tokens"),
    )
    return parsed.where(F.col("node_id").isNotNull())


def node_degree(adjacency: DataFrame, metric: str = "neighbours") -> DataFrame:
    """Sum of a per-line measure per head node.

    ``metric="neighbours"`` counts listed connections (repeats and self
    references included, no reverse edges); ``"line_chars"`` sums line length
    minus one, the character-count score.
    """
    return adjacency.groupBy("node_id").agg(F.sum(metric).cast("long").alias("degree"))


def name_lookup(lines: DataFrame, col: str = "value") -> DataFrame:
    """``id "NAME"`` lines to one name per id (the greatest by code-point order).

    A line is split at every double quote with trailing empty pieces dropped;
    it needs two pieces, the first trimmed being a 64-bit integer.
    """
    pieces = split_keep_leading(col, '"')
    parsed = lines.select(pieces.alias("_p")).where(F.size("_p") >= 2)
    named = parsed.select(
        parse_long(strip_low(F.get(F.col("_p"), 0))).alias("node_id"),
        F.get(F.col("_p"), 1).alias("name"),
    ).where(F.col("node_id").isNotNull())
    return named.groupBy("node_id").agg(F.max("name").alias("name"))


def degree_extremes(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """The most and the least connected node (ties to the smaller id), named.

    One global aggregate of two ``min(struct)`` values, partial per task; the
    two winners are checkpointed and then looked up by a two-row broadcast
    semi join, so only their name lines are shuffled.
    """
    ext = degrees.agg(
        F.min(F.struct((-F.col("degree")).alias("k"), F.col("node_id"), F.col("degree"))).alias("most"),
        F.min(F.struct(F.col("degree").alias("k"), F.col("node_id"), F.col("degree"))).alias("least"),
    )
    rows = ext.select(
        F.explode(
            F.array(
                F.struct(F.lit("most").alias("extreme"), F.col("most.node_id").alias("node_id"), F.col("most.degree").alias("degree")),
                F.struct(F.lit("least").alias("extreme"), F.col("least.node_id").alias("node_id"), F.col("least.degree").alias("degree")),
            )
        ).alias("r")
    ).select("r.*").where(F.col("node_id").isNotNull())
    # The two winners feed both the name filter and the result; writing them
    # once keeps the degree aggregation from running for each branch.
    ensure_checkpoint_dir(degrees.sparkSession)
    rows = rows.checkpoint()
    wanted = names.join(F.broadcast(rows.select("node_id")), "node_id", "left_semi")
    return rows.join(F.broadcast(wanted), "node_id", "left").select("extreme", "node_id", "name", "degree")


def undirected_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct undirected links ``(src, dst)`` in both directions.

    Further tokens that are 64-bit integers link to the head; self links are
    dropped and repeated links kept once.  Both directions come out of one
    pass over the lines.
    """
    one_way = adjacency.select(
        F.col("node_id").alias("a"), F.explode(F.transform("tokens", lambda t: parse_long(t))).alias("b")
    ).where(F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = one_way.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
            )
        ).alias("_e")
    ).select("_e.src", "_e.dst")
    return both.distinct()


def distinct_neighbour_degrees(adjacency: DataFrame) -> DataFrame:
    """Number of distinct other nodes linked to each node, in either direction."""
    return undirected_edges(adjacency).groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("degree"))


def clustering(edges: DataFrame) -> DataFrame:
    """``node_id, degree, triangles, clustering`` of each linked node.

    ``edges`` has each link in both directions.  Links are followed only from
    the node of lower degree to that of higher degree, so even a hub that is
    linked to all nodes leads to few others: never to more than the square
    root of twice the number of links.  A triangle is then found once, as
    a node that both ends of a link lead to.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    degrees = edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("degree"))
    # Each node tells its degree to its neighbours; those of a link meet under its two ends.
    pair = F.struct(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    ranked = edges.join(degrees, F.col("src") == F.col("node_id")).select(
        pair.alias("pair"), F.struct("degree", F.col("src").alias("node")).alias("end")
    )
    links = ranked.groupBy("pair").agg(F.min("end").alias("low"), F.max("end").alias("high"))
    links = links.select(F.col("low.node").alias("low"), F.col("high.node").alias("high")).checkpoint()
    ahead = links.groupBy("low").agg(F.collect_list("high").alias("ahead"))
    third = F.explode(F.array_intersect("ahead", "ahead_of_high"))
    corners = (
        links.join(ahead, "low")
        .join(ahead.select(F.col("low").alias("high"), F.col("ahead").alias("ahead_of_high")), "high")
        .select("low", "high", third.alias("third"))
        .select(F.explode(F.array("low", "high", "third")).alias("node_id"))
    )
    triangles = corners.groupBy("node_id").agg(F.count(F.lit(1)).alias("triangles"))
    found = F.coalesce("triangles", F.lit(0).cast("long"))
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return degrees.join(triangles, "node_id", "left").select(
        "node_id", "degree", found.alias("triangles"), F.try_divide(found, pairs).alias("clustering")
    )


def all_nodes(adjacency: DataFrame) -> DataFrame:
    """Heads of valid lines plus every linked node, from one pass over the lines."""
    linked = F.filter(F.transform("tokens", lambda t: parse_long(t)), lambda v: v.isNotNull())
    return adjacency.select(F.explode(F.array_union(F.array(F.col("node_id")), linked)).alias("node_id")).distinct()


def separation_degrees(edges: DataFrame, start: int) -> DataFrame:
    """Breadth-first hop counts from ``start`` to every reachable node.

    Links are hash-partitioned by source and checkpointed once, so a round
    shuffles only its frontier (or broadcasts it while it is small).  Links go
    both ways, so a neighbour of the newest frontier that was reached before
    lies in that frontier or the one before it; an anti join with these two
    leaves the new nodes.  Every frontier is checkpointed once and never
    rewritten.  Stops when the frontier is empty.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("src", "dst").repartition(parts, "src").checkpoint()
    frontier = spark.createDataFrame([(int(start), 0)], "node_id bigint, hops int").checkpoint()
    reached = [frontier]
    for hops in count(1):
        seen = reduce(DataFrame.unionByName, [r.select("node_id") for r in reached[-2:]])
        nxt = (
            frontier.join(edges, frontier.node_id == edges.src)
            .select(F.col("dst").alias("node_id"))
            .distinct()
            .join(seen, "node_id", "left_anti")
        )
        size = Observation()
        frontier = (
            nxt.select("node_id", F.lit(hops).cast("int").alias("hops"))
            .observe(size, F.count(F.lit(1)).alias("n"))
            .checkpoint()
        )
        if not size.get["n"]:
            break
        reached.append(frontier)
    return reduce(DataFrame.unionByName, reached)


def _lowest_below(links: DataFrame) -> DataFrame:
    """Per node, its smallest neighbour below it (nodes with one)."""
    return links.groupBy(F.col("hi").alias("_node")).agg(F.min("lo").alias("_m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node of its closed
    neighbourhood (the node itself or its lowest neighbour)."""
    lows = _lowest_below(links)
    return (
        links.join(lows, links.lo == lows._node, "left")
        .select("hi", F.coalesce("_m", "lo").alias("lo"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its neighbours below it to the lowest of them."""
    lows = _lowest_below(links)
    moved = links.join(lows, links.hi == lows._node).select(F.col("lo").alias("hi"), F.col("_m").alias("lo"))
    own = lows.select(F.col("_node").alias("hi"), F.col("_m").alias("lo"))
    return moved.where(F.col("hi") != F.col("lo")).unionByName(own).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every link joins a leaf (an upper end with one link) to a
    centre that is never an upper end: each component is then a star around
    its smallest node.  One grouped count per node."""
    ends = links.select(
        F.explode(
            F.array(
                F.struct(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                F.struct(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
            )
        ).alias("_e")
    ).select("_e.*")
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return per_node.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    rewire the links, each kept once as ``(hi, lo)`` with ``hi > lo``, until
    every component is a star around its smallest node; each round is a
    grouped minimum and a join, the number of links never grows, and the
    number of rounds is O(log^2 n) whatever the diameter, where label
    propagation needs one round per hop of the longest shortest path.  The
    per-node minimum is combined map-side, so a hub stays cheap.  Links are
    checkpointed every round; the loop ends as soon as the links form stars
    around their smallest nodes, a test of one grouped count per node.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = (
        edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
        .checkpoint()
    )
    while not _is_star_forest(links):
        links = _small_star(_large_star(links)).checkpoint()
    centre = _lowest_below(links)
    return nodes.join(centre, nodes.node_id == centre._node, "left").select(
        "node_id", F.coalesce("_m", "node_id").alias("component")
    )


#: A node with more links than this has them split into blocks of about this size.
HUB_BLOCK = 100_000


def hub_blocks(degree: Column, block: int = HUB_BLOCK) -> Column:
    """Number of blocks that the links of a node with ``degree`` links are split into."""
    return F.ceil(degree / F.lit(block)).cast("int")


def split_links(edges: DataFrame, degree: DataFrame, block: int = HUB_BLOCK) -> DataFrame:
    """``src, block, dst, deg``: each link with the degree of its source and its block among the source's links."""
    linked = edges.join(degree.select(F.col("node_id").alias("src"), "deg"), "src")
    return linked.select("src", F.pmod(F.xxhash64("dst"), hub_blocks(F.col("deg"), block)).cast("int").alias("block"), "dst", "deg")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    block: int = HUB_BLOCK,
) -> DataFrame:
    """Undirected random-walk rank: ``rank(v) = (1-d) + d * sum rank(u)/deg(u)``.

    Jacobi iteration from a degree-proportional start.  The map is a
    contraction with factor ``d`` in the degree-weighted max norm
    ``max_v |y(v)| / deg(v)`` (each node's inflow is at most its degree times
    the largest ``y(u) / deg(u)``), so after a round whose change has weighted
    norm ``c`` every node's error is at most ``deg(v) * B`` with
    ``B = c * d / (1 - d)``.  The loop stops once ``B * (1 + 1/tolerance)`` is
    at most the smallest ``rank(v) / deg(v)``, which bounds every node's
    relative error by ``tolerance``; the default guarantees 0.05%.  Unlike an
    L1 bound this test does not loosen as the node count grows, so the number
    of rounds does not rise with the size of the graph.

    Links are hash-partitioned once, by source and block, and checkpointed: the
    links of a hub lie in many tasks.  A round sends each rank to the blocks of
    its node, so only ranks and map-side sums are shuffled, never links; new
    and old ranks come from one aggregation over contributions and the previous
    ranks.  Each round is checkpointed, and the figures for the stopping test
    are observed while it is written.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("src", "dst")
    degree = edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).cast("double").alias("deg"))
    # Two numbers (total degree, node count) scale the start so ranks sum to n.
    total_degree, node_count = degree.agg(F.sum("deg"), F.count(F.lit(1))).first()
    if not node_count:
        return spark.createDataFrame([], "node_id bigint, rank double")
    links = (
        split_links(edges, degree, block)
        .select("src", "block", "dst", (F.lit(1.0) / F.col("deg")).alias("share"))
        .repartition(parts, "src", "block")
        .checkpoint()
    )
    scale = float(node_count) / float(total_degree)
    ranks = (
        degree.select("node_id", (F.col("deg") * F.lit(scale)).alias("rank"), "deg")
        .repartition(parts, "node_id")
        .checkpoint()
    )
    base = 1.0 - damping
    while True:
        every_block = F.explode(F.sequence(F.lit(0), hub_blocks(F.col("deg"), block) - 1)).alias("block")
        sent = links.join(ranks.select(F.col("node_id").alias("src"), every_block, "rank"), ["src", "block"]).select(
            F.col("dst").alias("node_id"),
            (F.col("rank") * F.col("share")).alias("flow"),
            F.lit(0.0).alias("old"),
            F.lit(0.0).alias("deg"),
        )
        kept = ranks.select("node_id", F.lit(0.0).alias("flow"), F.col("rank").alias("old"), "deg")
        summed = (
            sent.unionByName(kept)
            .groupBy("node_id")
            .agg(F.sum("flow").alias("flow"), F.sum("old").alias("old"), F.sum("deg").alias("deg"))
        )
        new_rank = F.lit(base) + F.lit(damping) * F.col("flow")
        # The convergence figures are observed while the round is written, so
        # no extra pass reads the round back; a maximum and a minimum are
        # unaffected by retried tasks.
        seen = Observation()
        ranks = (
            summed.select("node_id", new_rank.alias("rank"), "deg", F.abs(new_rank - F.col("old")).alias("_d"))
            .observe(
                seen,
                F.max(F.col("_d") / F.col("deg")).alias("change"),
                F.min(F.col("rank") / F.col("deg")).alias("floor"),
            )
            .select("node_id", "rank", "deg")
            .checkpoint()
        )
        change, floor = seen.get["change"], seen.get["floor"]
        if (change or 0.0) * damping / base * (1.0 + 1.0 / tolerance) <= floor:
            break
    return ranks.select("node_id", "rank")
