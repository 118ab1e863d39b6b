"""Post stream jobs (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sketches, text, windows
from quarry.sources.tables import read_table


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return text.extract_hashtags(_posts(spark, root), ["seq", "posted_at"])


def hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    return text.hashtag_totals(_posts(spark, root))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return text.hashtag_pairs(_posts(spark, root))


def post_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return text.text_length_stats(_posts(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    tags = text.extract_hashtags(_posts(spark, root), [])
    return sketches.heavy_hitters(tags, "hashtag", support)


def trending_hashtags_batch(spark: SparkSession, root: str, window_seconds: int = 300, k: int = 10) -> DataFrame:
    tags = text.extract_hashtags(_posts(spark, root), ["posted_at"])
    panes = windows.key_panes(tags, F.col("hashtag"), "posted_at", "hashtag")
    return windows.top_k_sliding(panes, "hashtag", window_seconds, k, count_name="uses")


def running_post_length_batch(spark: SparkSession, root: str) -> DataFrame:
    """Running post count, total, truncated mean and maximum length after each
    arrival second holding at least one counted post."""
    from quarry.operators.weblogs import arrival_second
    from quarry.functions.strings import utf16_length

    posts = _posts(spark, root).where(F.col("text").isNotNull())
    per_second = posts.groupBy(arrival_second("posted_at").alias("s")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(utf16_length("text")).cast("long").alias("total_chars"),
        F.max(utf16_length("text")).cast("long").alias("max_chars"),
    )
    return running_length(per_second)


def running_length(per_second: DataFrame) -> DataFrame:
    """Cumulative stats from per-second ``posts, total_chars, max_chars``."""
    run = windows.cumulative_totals(per_second, ["posts", "total_chars"], ["max_chars"])
    return run.select(
        F.timestamp_seconds("s").alias("second"),
        "posts",
        "total_chars",
        F.expr("total_chars div posts").cast("long").alias("mean_chars"),
        F.col("max_chars").cast("long"),
    )


# Reference SQL (DuckDB dialect).
_TAGS_CTE = r"""
s0 AS (SELECT seq, posted_at, text, regexp_replace(text, ' +$', '') AS st FROM posts),
pieces AS (
  SELECT seq, posted_at, text,
         CASE WHEN st = '' AND text <> '' THEN []::VARCHAR[] ELSE string_split(st, ' ') END AS ps
  FROM s0
),
tags AS (
  SELECT seq, posted_at, hashtag FROM (SELECT seq, posted_at, unnest(ps) AS hashtag FROM pieces)
  WHERE regexp_matches(hashtag, '^[\x00-\x20]*#')
)
"""

POST_HASHTAGS_SQL = f"WITH {_TAGS_CTE} SELECT seq, posted_at, hashtag FROM tags"

HASHTAG_TOTALS_SQL = f"""
WITH {_TAGS_CTE} SELECT hashtag, count(*) AS uses, count(DISTINCT seq) AS posts FROM tags GROUP BY 1
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {_TAGS_CTE},
d AS (SELECT DISTINCT seq, hashtag FROM tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM d a JOIN d b ON a.seq = b.seq AND a.hashtag < b.hashtag GROUP BY 1, 2
"""

_U16 = r"(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')))"

POST_LENGTH_STATS_SQL = f"""
SELECT count(text) AS posts, CAST(coalesce(sum({_U16}), 0) AS BIGINT) AS total_chars,
       CAST(CASE WHEN count(text) > 0 THEN coalesce(sum({_U16}), 0) // count(text) END AS BIGINT) AS mean_chars,
       CAST(max({_U16}) AS BIGINT) AS max_chars
FROM posts
"""

RUNNING_POST_LENGTH_BATCH_SQL = f"""
WITH ps AS (
  SELECT date_trunc('second', posted_at) AS second, count(*) AS n, sum({_U16}) AS tot, max({_U16}) AS mx
  FROM posts WHERE text IS NOT NULL GROUP BY 1
),
run AS (
  SELECT second, sum(n) OVER w AS posts, sum(tot) OVER w AS total_chars, max(mx) OVER w AS max_chars
  FROM ps WINDOW w AS (ORDER BY second ROWS UNBOUNDED PRECEDING)
)
SELECT second, CAST(posts AS BIGINT) AS posts, CAST(total_chars AS BIGINT) AS total_chars,
       CAST(total_chars // posts AS BIGINT) AS mean_chars, CAST(max_chars AS BIGINT) AS max_chars
FROM run
"""

TRENDING_HASHTAGS_BATCH_SQL = f"""
WITH {_TAGS_CTE},
pane AS (SELECT hashtag, CAST(floor(epoch_us(posted_at) / 1000000) AS BIGINT) AS s, count(*) AS n FROM tags GROUP BY 1, 2),
spread AS (SELECT hashtag, unnest(range(s + 1, s + 301)) AS t, n FROM pane),
cnt AS (SELECT hashtag, t, sum(n) AS uses FROM spread GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY uses DESC, hashtag) AS rk FROM cnt)
SELECT make_timestamp(t * 1000000) AS tick, CAST(rk AS INTEGER) AS rank, hashtag, CAST(uses AS BIGINT) AS uses
FROM r WHERE rk <= 10
"""
