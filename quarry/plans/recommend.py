"""Rating-model jobs: held-out predictions, similar movies, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend
from quarry.operators.tables import title_lookup
from quarry.plans.movies import latest_user_movie_ratings_of
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest rating of each movie (the rating may be NULL),
    checkpointed into the shared checkpoint folder: the model jobs read it
    several times (fit, hold-out split, rated pairs), and a checkpoint costs
    one write instead of a fresh scan and de-duplication shuffle of the raw
    ratings in every branch."""
    ensure_checkpoint_dir(spark)
    return latest_user_movie_ratings_of(read_table(spark, root, "ratings")).checkpoint()


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest rating of each movie, NULL ratings dropped."""
    return latest_ratings(spark, root).where(F.col("rating").isNotNull())


def movie_rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    return recommend.held_out_predictions(current_scores(spark, root))


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    return recommend.similar_movies(current_scores(spark, root).select("user_id", "movie_id", "rating"))


def user_top_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten movies per user that the user has not rated, best predicted first
    from the user's own ratings.

    A movie counts as rated when the user has any rating row for it, even
    one whose latest rating is NULL.
    """
    picks = recommend.personal_top(latest_ratings(spark, root), n)
    titles = title_lookup(read_table(spark, root, "movies").select("movie_id", "title"))
    return picks.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "predicted_rating")


SIMILAR_MOVIES_SQL = """
WITH l AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) WHERE rn = 1 AND rating IS NOT NULL
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS co_raters,
       sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS similarity
FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 10
"""
