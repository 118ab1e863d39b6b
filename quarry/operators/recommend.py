"""Rating models: baseline-bias predictions, item similarity and top-N
recommendations.

The model is ``rating ~ mean + movie bias + user bias`` with shrinkage: each
bias is a sum of residuals divided by ``count + shrinkage``.  Fitting is two
grouped aggregations, so it scales linearly and a heavy user or popular
movie is reduced map-side.  Recommendations add the user's own taste: what
the user thought of movies that the same people like.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

MOVIE_SHRINKAGE = 5.0
USER_SHRINKAGE = 5.0
# Ratings in a block of movies, about; the ratings of two blocks meet in one task.
PAIR_BLOCK = 4_000_000
# Blocks at least, so that every core has work.
PAIR_BLOCKS = 10
# Pairs that a task holds at a time.
PAIRS_AT_ONCE = 2_000_000
# Two movies are compared once they share this many raters, and a likeness that
# rests on few of them counts for less.
TASTE_CO_RATERS = 10
TASTE_SHRINKAGE = 25.0
# Movies most alike that pass on what a user thought of a movie.
NEIGHBOURS = 20


def fit_biases(train: DataFrame, movie_shrinkage: float = MOVIE_SHRINKAGE, user_shrinkage: float = USER_SHRINKAGE):
    """Return ``(mean, movie_bias, user_bias)`` for the baseline model.

    One aggregation gives each movie's rating sum and count; it is
    checkpointed, and both the global mean (a float) and the movie biases
    come from that per-movie table.  A second aggregation over the ratings
    joined with the movie biases gives the user biases, so the ratings are
    read twice in all.
    """
    ensure_checkpoint_dir(train.sparkSession)
    per_movie = (
        train.groupBy("movie_id")
        .agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    mu = per_movie.agg(F.sum("_sum") / F.sum("_n")).first()[0]
    mu = 0.0 if mu is None else float(mu)
    movie_bias = per_movie.select(
        "movie_id",
        ((F.col("_sum") - F.col("_n") * F.lit(mu)) / (F.col("_n") + F.lit(movie_shrinkage))).alias("movie_bias"),
    )
    user_bias = (
        train.join(movie_bias, "movie_id")
        .groupBy("user_id")
        .agg(
            (F.sum(F.col("rating") - mu - F.col("movie_bias")) / (F.count(F.lit(1)) + F.lit(user_shrinkage))).alias(
                "user_bias"
            )
        )
    )
    return mu, movie_bias, user_bias


def predict(pairs: DataFrame, mu, movie_bias: DataFrame, user_bias: DataFrame) -> DataFrame:
    """Predicted rating for ``(user_id, movie_id)`` pairs whose user and movie
    both appear in the training data."""
    return (
        pairs.join(movie_bias, "movie_id")
        .join(user_bias, "user_id")
        .withColumn("prediction", mu + F.col("movie_bias") + F.col("user_bias"))
        .drop("movie_bias", "user_bias")
    )


def held_out_predictions(ratings: DataFrame, modulus: int = 10) -> DataFrame:
    """Hold out pairs with ``(user_id + movie_id) mod modulus = 0``, fit on the
    rest, and predict the held-out pairs known to the model."""
    held = F.pmod(F.col("user_id") + F.col("movie_id"), F.lit(modulus)) == 0
    train, test = ratings.where(~held), ratings.where(held)
    mu, movie_bias, user_bias = fit_biases(train)
    return predict(test.select("user_id", "movie_id", "rating"), mu, movie_bias, user_bias).select(
        "user_id", "movie_id", "rating", "prediction"
    )


def global_rank(df: DataFrame, order: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Dense 1-based rank by a total order without gathering rows in one task.

    Rows are range-partitioned by the order; each partition numbers its rows
    and adds the row count of all earlier partitions, taken from a table
    with one row per partition.  The partitions are checkpointed, so that
    both uses see the same ones.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_local")).drop(
        "_pid", "_local", "_off"
    )


def by_bias(movie_bias: DataFrame) -> DataFrame:
    """Movies with their ``item_rank`` in the order that all users share under the baseline model."""
    return global_rank(movie_bias, [F.col("movie_bias").desc(), F.col("movie_id").asc()], "item_rank")


def _near_top(n: int):
    """Whether a user's taken ``item_rank`` lies before the ``n``-th free one: fewer than ``n`` ranks below it are free.

    A user's ranks have to be distinct; those that are null come first and don't count.
    """
    place = F.count("item_rank").over(Window.partitionBy("user_id").orderBy("item_rank"))
    return F.col("item_rank") - place < n


def _first_free(users: DataFrame, near_top: DataFrame, n: int) -> DataFrame:
    """``user_id, item_rank``: the first ``n`` ranks that are not among the taken ones near the top."""
    taken = near_top.groupBy("user_id").agg(F.collect_list("item_rank").alias("_taken"))
    none = F.array().cast("array<bigint>")
    mine = users.join(taken, "user_id", "left").select("user_id", F.coalesce("_taken", none).alias("_taken"))
    ranks = F.sequence(F.lit(1).cast("long"), F.size("_taken").cast("long") + n)
    return mine.select("user_id", F.explode(F.array_except(ranks, "_taken")).alias("item_rank"))


def top_unrated(rated: DataFrame, movie_bias: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scored movies each user has not rated.

    ``rated`` holds each distinct ``(user_id, movie_id)`` pair a user rated.

    Under the baseline model every user orders movies the same way (by movie
    bias), so a user's picks are the first ranks of that order that the user's
    own movies leave free.  Only the rated movies before the last pick matter,
    and they are found from the ranks of the rated movies alone.
    """
    ranked = by_bias(movie_bias)
    taken = rated.join(ranked, "movie_id").select("user_id", "item_rank")
    near_top = taken.withColumn("_near", _near_top(n)).where("_near").drop("_near")
    free = _first_free(rated.select("user_id").distinct(), near_top, n).join(ranked, "item_rank")
    order = Window.partitionBy("user_id").orderBy("item_rank")
    return free.select("user_id", F.row_number().over(order).alias("rank"), "movie_id", "movie_bias")


def neighbours(
    residuals: DataFrame, k: int = NEIGHBOURS, min_co_raters: int = TASTE_CO_RATERS, shrinkage: float = TASTE_SHRINKAGE
) -> DataFrame:
    """The ``k`` movies most alike to each movie: ``movie_id, other, weight``.

    ``residuals`` has what each rating (``user_id, movie_id, rating``) differs
    from the baseline model.  Movies are alike when the same users rate both
    above, or both below, what the model expects.
    """
    pairs = co_rating_pairs(_with_raters(residuals, min_co_raters), min_co_raters)
    trust = F.col("co_raters") / (F.col("co_raters") + F.lit(shrinkage))
    pairs = pairs.withColumn("weight", F.try_divide("dot", F.sqrt("norm_a") * F.sqrt("norm_b")) * trust)
    both = F.array(
        F.struct(F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("other")),
        F.struct(F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("other")),
    )
    links = pairs.where(F.col("weight") > 0).select(F.explode(both).alias("_p"), "weight").select("_p.*", "weight")
    best = Window.partitionBy("movie_id").orderBy(F.desc("weight"), "other")
    return links.withColumn("_pos", F.row_number().over(best)).where(F.col("_pos") <= k).drop("_pos")


def personal_top(latest: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, rank, movie_id, predicted_rating``: the ``n`` unrated movies best predicted for each user.

    ``latest`` has one row per user and movie; a null rating makes a movie
    rated but tells nothing.  A prediction is the baseline plus the user's
    taste: the weighted mean of the user's residuals at the movies that have
    this one among their neighbours, drawn towards zero when these are few.
    Movies without any keep the baseline, whose order all users share; of these
    only the first ``n`` of each user are looked up.

    What a user's ratings say about other movies is sent to the user once; the
    picks and the ranks they leave free are found there.
    """
    known = latest.where(F.col("rating").isNotNull())
    mu, movie_bias, user_bias = fit_biases(known)
    ranked, user_bias = by_bias(movie_bias).checkpoint(), user_bias.checkpoint()
    expected = F.lit(mu) + F.col("movie_bias") + F.col("user_bias")
    rated = (
        latest.join(ranked, "movie_id")
        .join(user_bias, "user_id")
        .select("user_id", "movie_id", "item_rank", (F.col("rating") - expected).alias("rating"))
        .checkpoint()
    )
    residuals = rated.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    others = ranked.withColumnRenamed("movie_id", "other")
    links = neighbours(residuals).join(others, "other").drop("other")
    votes = residuals.join(links, "movie_id").select(
        "user_id", "item_rank", "movie_bias", (F.col("rating") * F.col("weight")).alias("vote"), "weight"
    )
    none = F.lit(None).cast("double")
    own = rated.select("user_id", "item_rank", none.alias("movie_bias"), none.alias("vote"), none.alias("weight"))
    best = Window.partitionBy("user_id").orderBy("own", F.desc(F.col("movie_bias") + F.col("taste")))
    found = (
        votes.union(own)
        .repartition("user_id")
        .groupBy("user_id", "item_rank")
        .agg(
            F.max("movie_bias").alias("movie_bias"),
            (F.sum("vote") / (F.sum("weight") + F.lit(1.0))).alias("taste"),
            F.max(F.col("weight").isNull()).alias("own"),
        )
        .select("*", _near_top(n).alias("near"), (~F.col("own") & (F.rank().over(best) <= n)).alias("liked"))
        .where("near or liked")
        .checkpoint()
    )
    free = _first_free(user_bias.select("user_id"), found.where("near"), n).withColumn("taste", F.lit(0.0))
    scored = found.where("liked").select("user_id", "item_rank", "taste").union(free).join(ranked, "item_rank")
    scored = scored.withColumn("score", F.col("movie_bias") + F.col("taste"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .join(user_bias, "user_id")
        .select("user_id", "rank", "movie_id", (F.lit(mu) + F.col("score") + F.col("user_bias")).alias("predicted_rating"))
    )


def co_rating_pairs(ratings: DataFrame, least: int = 1, block: int = PAIR_BLOCK) -> DataFrame:
    """Per movie pair ``a < b`` that at least ``least`` users rated both of: co-raters,
    dot product and both squared norms over the common users.

    Movies are dealt into blocks, and the ratings of every two blocks meet in one
    task, which adds up all their pairs.  So ratings are shuffled, once for each
    block, but never the pairs that a user's ratings make, whose number grows
    with the square of the movies that the user rated.
    """
    ratings = ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).dropna()
    blocks = max(PAIR_BLOCKS, -(-ratings.count() // block))
    own, other = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"), F.col("_other")
    met = ratings.select("*", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"))
    met = met.select(
        F.least("_own", other).alias("low"),
        F.greatest("_own", other).alias("high"),
        (F.col("_own") <= other).alias("left"),
        "user_id",
        "movie_id",
        "rating",
    )
    schema = "movie_a long, movie_b long, co_raters long, dot double, norm_a double, norm_b double"

    def pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        user, movie, rating, left = (rows[c].to_numpy() for c in ("user_id", "movie_id", "rating", "left"))
        one = user[left], movie[left], rating[left]
        same = key[0] == key[1]
        a, b, sums = _pair_sums(one, one if same else (user[~left], movie[~left], rating[~left]), same, least)
        swap = a > b
        columns = [
            np.where(swap, b, a), np.where(swap, a, b), sums[0].astype(np.int64), sums[1],
            np.where(swap, sums[3], sums[2]), np.where(swap, sums[2], sums[3]),
        ]
        return pa.table(columns, names=["movie_a", "movie_b", "co_raters", "dot", "norm_a", "norm_b"])

    return met.groupBy("low", "high").applyInArrow(pair, schema)


def _pair_sums(one: tuple, two: tuple, same: bool, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Movies of ``one`` and of ``two`` (users, movies, ratings) with at least ``least`` common users, and per pair the
    number of these, the sum of products and both sums of squares.  If both are the ``same``, each pair comes once."""
    by_movie, by_user = np.argsort(one[1], kind="stable"), np.argsort(two[0], kind="stable")
    user, movie, rating = (column[by_movie] for column in one)
    users, movies, ratings = (column[by_user] for column in two)
    (ids, code), (other_ids, other_code) = (np.unique(m, return_inverse=True) for m in (movie, movies))
    first = np.searchsorted(users, user)
    count = np.searchsorted(users, user, "right") - first
    upto = np.cumsum(count)
    keys, sums = np.empty(0, np.int64), np.empty((4, 0))
    found = []
    start = 0
    while start < len(movie):
        end = max(start + 1, int(np.searchsorted(upto, upto[start] - count[start] + PAIRS_AT_ONCE, "right")))
        n = count[start:end]
        row = np.repeat(np.arange(start, end), n)
        at = np.arange(len(row)) + np.repeat(first[start:end] - np.cumsum(n) + n, n)
        if same:
            once = movie[row] < movies[at]
            row, at = row[once], at[once]
        x, y = rating[row], ratings[at]
        # The movie that the last rows belong to may go on, so its sums so far are added to.
        keys = np.concatenate([keys, code[row] * len(other_ids) + other_code[at]])
        sums = np.concatenate([sums, np.stack([np.ones(len(row)), x * y, x * x, y * y])], axis=1)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        edges = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, sums = keys[edges], np.add.reduceat(sums[:, order], edges, axis=1) if len(edges) else sums
        done = len(keys) if end == len(movie) else int(np.searchsorted(keys, code[end] * len(other_ids)))
        enough = np.flatnonzero(sums[0, :done] >= least)
        found.append((keys[enough], sums[:, enough]))
        keys, sums = keys[done:], sums[:, done:]
        start = end
    if not found:
        return ids, ids, sums
    keys, sums = np.concatenate([k for k, _ in found]), np.concatenate([s for _, s in found], axis=1)
    if not len(keys):
        return keys, keys, sums
    return ids[keys // len(other_ids)], other_ids[keys % len(other_ids)], sums


def _with_raters(ratings: DataFrame, least: int) -> DataFrame:
    """Ratings of the movies that at least ``least`` users rated."""
    raters = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_raters"))
    return ratings.join(raters.where(F.col("_raters") >= least), "movie_id", "left_semi")


def similar_movies(ratings: DataFrame, min_co_raters: int = 10) -> DataFrame:
    """Cosine similarity of movie pairs over their common raters.

    ``ratings`` holds one row per user and movie.  A pair cannot have more
    co-raters than either movie has raters, so movies rated by fewer than
    ``min_co_raters`` users are dropped before pairing: an exact cut of the
    long tail, which removes a third of the user pairs on the sample tables.
    The similarity is null when all common raters gave one of them zero.
    """
    pairs = co_rating_pairs(_with_raters(ratings, min_co_raters), min_co_raters)
    return pairs.select(
        "movie_a",
        "movie_b",
        "co_raters",
        F.try_divide("dot", F.sqrt("norm_a") * F.sqrt("norm_b")).alias("similarity"),
    )
