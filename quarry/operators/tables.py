"""Table analytics over people, ratings, movie listings and vehicle records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` by name and in its order: others are dropped,
    missing ones are NULL.  Fails where a missing column may not be NULL."""
    return df.to(schema)


def average_by_key(df: DataFrame, key: str, value: str, name: str = "average") -> DataFrame:
    """Mean of ``value`` per ``key`` as a double, NULL keys forming their own group.

    Spark plans this as a partial (map-side) sum and count, one shuffle on
    ``key`` and a final merge, so a hot key costs one row per task.
    """
    return (
        df.groupBy(key)
        .agg(F.avg(F.col(value).cast("double")).alias(name))
        .orderBy(F.col(key).asc_nulls_first())
    )


def value_histogram(df: DataFrame, col: str, name: str = "count", ascending: bool = True) -> DataFrame:
    """Rows per distinct value; ``count(col)`` so the NULL group reports 0."""
    order = F.col(col).asc_nulls_first() if ascending else F.col(col).desc_nulls_last()
    return df.groupBy(col).agg(F.count(col).alias(name)).orderBy(order)


def title_lookup(movies: DataFrame, key: str = "movie_id", label: str = "title") -> DataFrame:
    """One label per id: the greatest non-NULL label by code-point order.

    A listing can name an id twice with no column saying which row is newer,
    so the choice must not depend on scan order; ``max`` on strings compares
    UTF-8 bytes, which is code-point order.
    """
    return movies.groupBy(key).agg(F.max(label).alias(label))


def attach_labels(df: DataFrame, lookup: DataFrame, key: str, broadcast_lookup: bool = False) -> DataFrame:
    """Many-to-one left lookup; an id missing from the lookup gets NULL.

    ``lookup`` must hold one row per key (see :func:`title_lookup`) so rows are
    never multiplied.  ``broadcast_lookup`` forces a broadcast only where the
    caller has bounded the lookup's size; otherwise adaptive execution picks
    the strategy from the runtime size.
    """
    side = F.broadcast(lookup) if broadcast_lookup else lookup
    return df.join(side, key, "left")


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key, NULL-valued measures included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def ordered(df: DataFrame, keys: list[str], ascending: bool = True) -> DataFrame:
    """Total order by ``keys`` in one direction (NULLs first when ascending),
    planned as a range-partitioned distributed sort."""
    order = [F.col(k).asc_nulls_first() if ascending else F.col(k).desc_nulls_last() for k in keys]
    return df.orderBy(*order)


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, never a full sort; the numbering then
    runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def labelled_top_k(
    counts: DataFrame,
    labels_source: DataFrame,
    key: str,
    measure: str,
    k: int,
    label: str = "title",
) -> DataFrame:
    """Top ``k`` keys by ``measure`` (descending, key ascending) with their labels.

    The label source is semi-joined with the ``k`` winners (a broadcast of
    exactly ``k`` ids) before it is aggregated, so only the winners' listing
    rows are shuffled.
    """
    top = top_k(counts, [F.col(measure).desc(), F.col(key).asc()], k)
    winners = F.broadcast(top.select(key))
    labels = title_lookup(labels_source.join(winners, key, "left_semi"), key, label)
    return top.join(F.broadcast(labels), key, "left")


def latest_by(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order_cols`` then ``value_cols``.

    NULL sorts below any value.  A single hash aggregate of ``max(struct)``
    with map-side partial aggregation; no sort or window, so a hot key is
    reduced before the shuffle.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order_cols + value_cols])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order_cols + value_cols])


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: scores (non-NULL ratings), mean score, distinct raters, title."""
    stats = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("scores"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("raters"),
    )
    return attach_labels(stats, title_lookup(movies), "movie_id").select(
        "movie_id", "title", "scores", "mean_rating", "raters"
    )


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, mean non-NULL rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL ``LIKE``; NULL never matches."""
    return df.where(F.col(col).like(pattern))


def filter_ignore_case(df: DataFrame, col: str, value: str) -> DataFrame:
    """Equality ignoring letter case, no trimming; NULL never matches."""
    return df.where(F.lower(F.col(col)) == F.lower(F.lit(value)))


def group_counts(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per distinct combination of ``keys``, NULL being a value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def genres_of(movies: DataFrame) -> DataFrame:
    """Distinct ``movie_id, genre`` over all listing rows of a movie."""
    return (
        movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
        .where(F.col("genre").isNotNull() & (F.col("genre") != "") & (F.col("genre") != "(no genres listed)"))
        .distinct()
    )
