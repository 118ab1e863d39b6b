"""Co-appearance graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.sources.tables import read_table

# The node whose separation degrees are reported by default.
DEFAULT_START_NODE = 8796093022209


def _adjacency(spark: SparkSession, root: str) -> DataFrame:
    return graph.parse_adjacency(read_table(spark, root, "graph_lines"))


def adjacency_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return _adjacency(spark, root).select("node_id", "neighbours", "line_chars")


def node_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.node_degree(_adjacency(spark, root), "neighbours")


def hero_degree_line_chars(spark: SparkSession, root: str) -> DataFrame:
    return graph.node_degree(_adjacency(spark, root), "line_chars").withColumnRenamed("degree", "score")


def node_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    return graph.name_lookup(read_table(spark, root, "node_name_lines"))


def hero_degree_extremes(spark: SparkSession, root: str) -> DataFrame:
    degrees = graph.node_degree(_adjacency(spark, root), "neighbours")
    return graph.degree_extremes(degrees, node_name_lookup(spark, root))


def distinct_neighbour_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.distinct_neighbour_degrees(_adjacency(spark, root))


def hero_clustering(spark: SparkSession, root: str) -> DataFrame:
    """How many of each node's neighbours are linked to each other."""
    return graph.clustering(graph.undirected_edges(_adjacency(spark, root)))


def hero_separation_degrees(spark: SparkSession, root: str, start: int = DEFAULT_START_NODE) -> DataFrame:
    edges = graph.undirected_edges(_adjacency(spark, root))
    return graph.separation_degrees(edges, start)


def hero_connected_components(spark: SparkSession, root: str) -> DataFrame:
    adjacency = _adjacency(spark, root)
    edges = graph.undirected_edges(adjacency)
    return graph.connected_components(graph.all_nodes(adjacency), edges)


def hero_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph.pagerank(graph.undirected_edges(_adjacency(spark, root)))


# Lines to (node, tokens after the first); tokens are runs of non-whitespace.
_ADJ_CTE = r"""
tok AS (
  SELECT value, list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS t
  FROM graph_lines
),
adj AS (
  SELECT CAST(t[1] AS BIGINT) AS node_id, t[2:] AS rest, value FROM tok
  WHERE len(t) >= 1 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
)
"""

_EDGES_CTE = _ADJ_CTE + r""",
one AS (
  SELECT node_id AS a, CAST(b AS BIGINT) AS b FROM (SELECT node_id, unnest(rest) AS b FROM adj)
  WHERE regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
),
edges AS (
  SELECT DISTINCT src, dst FROM (SELECT a AS src, b AS dst FROM one UNION ALL SELECT b, a FROM one)
  WHERE src <> dst
)
"""

ADJACENCY_LINE_COUNTS_SQL = f"""
WITH {_ADJ_CTE}
SELECT node_id, CAST(len(rest) AS INTEGER) AS neighbours,
       CAST(len(value) + length(regexp_replace(value, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) - 1 AS INTEGER) AS line_chars
FROM adj
"""

NODE_DEGREES_SQL = f"""
WITH {_ADJ_CTE}
SELECT node_id, CAST(sum(len(rest)) AS BIGINT) AS degree FROM adj GROUP BY node_id
"""

HERO_DEGREE_LINE_CHARS_SQL = f"""
WITH {_ADJ_CTE}
SELECT node_id,
       CAST(sum(len(value) + length(regexp_replace(value, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) - 1) AS BIGINT) AS score
FROM adj GROUP BY node_id
"""

NODE_NAME_LOOKUP_SQL = r"""
WITH p AS (
  SELECT regexp_split_to_array(regexp_replace(value, '"+$', ''), '"') AS parts, value FROM node_name_lines
),
q AS (
  SELECT regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text, parts[2] AS name
  FROM p WHERE len(parts) >= 2 AND NOT (regexp_replace(value, '"+$', '') = '' AND value <> '')
)
SELECT CAST(id_text AS BIGINT) AS node_id, max(name) AS name FROM q
WHERE regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
GROUP BY 1
"""

HERO_DEGREE_EXTREMES_SQL = (
    f"""
WITH {_ADJ_CTE},
d AS (SELECT node_id, CAST(sum(len(rest)) AS BIGINT) AS degree FROM adj GROUP BY node_id),
n AS ("""
    + NODE_NAME_LOOKUP_SQL.strip().replace("WITH p AS", "WITH p0 AS").replace("FROM p WHERE", "FROM p0 WHERE")
    + """),
e AS (
  SELECT 'most' AS extreme, node_id, degree FROM (SELECT * FROM d ORDER BY degree DESC, node_id LIMIT 1)
  UNION ALL
  SELECT 'least', node_id, degree FROM (SELECT * FROM d ORDER BY degree, node_id LIMIT 1)
)
SELECT e.extreme, e.node_id, n.name, e.degree FROM e LEFT JOIN n USING (node_id)
"""
)

DISTINCT_NEIGHBOUR_DEGREES_SQL = f"""
WITH {_EDGES_CTE}
SELECT src AS node_id, count(*) AS degree FROM edges GROUP BY src
"""

HERO_SEPARATION_DEGREES_SQL = f"""
WITH RECURSIVE {_EDGES_CTE.strip()},
bfs(node_id, hops) AS (
  SELECT CAST({DEFAULT_START_NODE} AS BIGINT), 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.node_id WHERE b.hops < 64
)
SELECT node_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node_id
"""

HERO_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE.strip()},
nodes AS (SELECT node_id FROM adj UNION SELECT src FROM edges),
reach(node_id, c) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT e.dst, r.c FROM reach r JOIN edges e ON e.src = r.node_id
)
SELECT node_id, min(c) AS component FROM reach GROUP BY node_id
"""

HERO_CLUSTERING_SQL = f"""
WITH {_EDGES_CTE},
degrees AS (SELECT src, count(*) AS degree FROM edges GROUP BY src),
triangles AS (
    SELECT ab.src, count(*) // 2 AS triangles
    FROM edges ab JOIN edges bc ON bc.src = ab.dst JOIN edges ca ON ca.src = bc.dst AND ca.dst = ab.src
    GROUP BY ab.src
)
SELECT src AS node_id, degree, CAST(coalesce(triangles, 0) AS BIGINT) AS triangles,
       coalesce(triangles, 0) / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM degrees LEFT JOIN triangles USING (src)
"""
