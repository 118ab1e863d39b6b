"""Ratings and movie listing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators import tables as ops
from quarry.sources import files
from quarry.sources.tables import read_table


def rating_histogram_of(ratings: DataFrame) -> DataFrame:
    return ops.value_histogram(ratings, "rating", "count").select(F.col("rating").cast("double"), "count")


def rating_histogram_from_csv(spark: SparkSession, ratings_csv: str) -> DataFrame:
    """Ratings per value from a ratings CSV with a header line."""
    ratings = files.read_csv_typed(spark, ratings_csv, files.RATINGS_CSV_SCHEMA, header=True)
    return rating_histogram_of(ratings)


def most_rated_movies_of(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    counts = ops.count_by_key(ratings.select("movie_id"), "movie_id", "ratings")
    return ops.labelled_top_k(counts, movies.select("movie_id", "title"), "movie_id", "ratings", k).select(
        "rank", "movie_id", "title", "ratings"
    )


def read_movie_listing(spark: SparkSession, movies_csv: str) -> DataFrame:
    """Movie listing CSV (header ``movieId,title,genres``, quoted fields)."""
    listing = files.read_csv_strings(spark, movies_csv)
    return listing.select(
        F.col("movieId").try_cast("bigint").alias("movie_id"), F.col("title"), F.col("genres")
    ).where(F.col("movie_id").isNotNull())


def most_rated_movies_from_csv(spark: SparkSession, root: str, movies_csv: str, k: int = 20) -> DataFrame:
    """The ``k`` movies with most ratings, titled from the listing CSV."""
    ratings = read_table(spark, root, "ratings")
    return most_rated_movies_of(ratings, read_movie_listing(spark, movies_csv), k)


def most_rated_movies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return most_rated_movies_of(read_table(spark, root, "ratings"), read_table(spark, root, "movies"), k)


def movie_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per rated movie with its title (NULL when unlisted)."""
    ratings = read_table(spark, root, "ratings")
    counts = ops.count_by_key(ratings.select("movie_id"), "movie_id", "ratings")
    titles = ops.title_lookup(read_table(spark, root, "movies").select("movie_id", "title"))
    return ops.attach_labels(counts, titles, "movie_id").select("movie_id", "title", "ratings")


def movie_title_lookup(spark: SparkSession, root: str) -> DataFrame:
    return ops.title_lookup(read_table(spark, root, "movies").select("movie_id", "title"))


def movie_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_rating_summary(
        read_table(spark, root, "ratings"), read_table(spark, root, "movies").select("movie_id", "title")
    )


def user_rating_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_rating_activity(read_table(spark, root, "ratings"))


def latest_user_movie_ratings_of(ratings: DataFrame) -> DataFrame:
    return ops.latest_by(ratings, ["user_id", "movie_id"], ["rated_at"], ["rating"]).select(
        "user_id", "movie_id", "rating", "rated_at"
    )


def latest_user_movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    return latest_user_movie_ratings_of(read_table(spark, root, "ratings"))


def parse_rating_lines_from_text(spark: SparkSession, lines_path: str) -> DataFrame:
    """Rating fields picked by position from raw ``user,movie,rating,time`` lines;
    every line containing ``rating`` (the header) is dropped."""
    lines = files.read_lines(spark, lines_path)
    return files.read_fields(
        lines,
        [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("rated_at", "bigint")],
        drop_containing="rating",
    )


def read_ratings_as_strings(spark: SparkSession, ratings_csv: str) -> DataFrame:
    return files.read_csv_strings(spark, ratings_csv).select("userId", "movieId", "rating", "timestamp")


RATING_HISTOGRAM_SQL = """
SELECT rating, count(rating) AS count FROM ratings GROUP BY rating ORDER BY rating
"""

TITLE_LOOKUP_SQL = """
SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id
"""

MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS ratings FROM ratings GROUP BY movie_id),
t AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, ratings FROM c)
SELECT r.rank, r.movie_id, t.title, r.ratings FROM r LEFT JOIN t USING (movie_id) WHERE r.rank <= 20
"""

MOVIE_RATING_COUNTS_SQL = """
WITH c AS (SELECT movie_id, count(*) AS ratings FROM ratings GROUP BY movie_id),
t AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)
SELECT c.movie_id, t.title, c.ratings FROM c LEFT JOIN t USING (movie_id)
"""

MOVIE_RATING_SUMMARY_SQL = """
WITH s AS (SELECT movie_id, count(rating) AS scores, avg(rating) AS mean_rating,
                  count(DISTINCT user_id) AS raters FROM ratings GROUP BY movie_id),
t AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)
SELECT s.movie_id, t.title, s.scores, s.mean_rating, s.raters FROM s LEFT JOIN t USING (movie_id)
"""

USER_RATING_ACTIVITY_SQL = """
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""

LATEST_USER_MOVIE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
"""

RATINGS_AS_STRINGS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS userId, CAST(movie_id AS VARCHAR) AS movieId,
       CAST(rating AS VARCHAR) AS rating, CAST(rated_at AS VARCHAR) AS timestamp
FROM ratings
"""

PARSE_RATING_LINES_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
"""


def best_movies_by_genre(spark: SparkSession, root: str, k: int = 10, min_votes: int = 10) -> DataFrame:
    """The ``k`` best-rated movies of each genre among those with ``min_votes`` votes.

    A vote is a user's latest rating of the movie.  Ties go to more votes,
    then to the smaller id.
    """
    listing = read_table(spark, root, "movies")
    votes = latest_user_movie_ratings(spark, root).where(F.col("rating").isNotNull())
    means = votes.groupBy("movie_id").agg(F.count("rating").alias("votes"), F.avg("rating").alias("mean_rating"))
    competing = means.where(F.col("votes") >= min_votes).join(ops.genres_of(listing), "movie_id")
    order = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("votes"), "movie_id")
    best = competing.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(ops.title_lookup(listing.select("movie_id", "title")), "movie_id", "left").select(
        "genre", "rank", "movie_id", "title", "votes", "mean_rating"
    )


BEST_MOVIES_BY_GENRE_SQL = """
WITH votes AS (
    SELECT movie_id, count(rating) AS votes, avg(rating) AS mean_rating
    FROM (LATEST)
    GROUP BY movie_id HAVING count(rating) >= 10
), genres AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
), ranked AS (
    SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, votes DESC, movie_id) AS INTEGER)
           AS rank, movie_id, votes, mean_rating
    FROM votes JOIN genres USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)')
)
SELECT genre, rank, movie_id, title, votes, mean_rating
FROM ranked LEFT JOIN (TITLES) AS titles USING (movie_id) WHERE rank <= 10
""".replace("TITLES", TITLE_LOOKUP_SQL.strip()).replace("LATEST", LATEST_USER_MOVIE_RATINGS_SQL.strip())


def genre_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listed genre: rated movies, scores, mean score and distinct raters.

    A movie's genres are the union over its listing rows of the
    ``|``-separated genres; ``(no genres listed)`` gives none.  Ratings are
    joined to the (movie, genre) pairs, so a rating counts once for each
    genre of its movie.
    """
    genres = ops.genres_of(read_table(spark, root, "movies"))
    ratings = read_table(spark, root, "ratings").select("movie_id", "user_id", "rating")
    return (
        ratings.join(genres, "movie_id")
        .groupBy("genre")
        .agg(
            F.count_distinct("movie_id").alias("movies"),
            F.count("rating").alias("scores"),
            F.avg("rating").alias("mean_rating"),
            F.count_distinct("user_id").alias("raters"),
        )
    )


GENRE_RATING_SUMMARY_SQL = """
WITH g AS (
  SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre IS NOT NULL AND genre <> '' AND genre <> '(no genres listed)'
)
SELECT genre, count(DISTINCT r.movie_id) AS movies, count(rating) AS scores, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS raters
FROM ratings r JOIN g USING (movie_id) GROUP BY genre
"""


def movie_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Votes and mean rating of each movie as they stood at the end of each year with ratings.

    A user's latest rating replaces the earlier ones.  So each year adds what
    its users' last ratings change, and a movie's years are added up in order.
    """
    ratings = read_table(spark, root, "ratings").withColumn("year", F.year(F.timestamp_seconds("rated_at")))
    by_user = Window.partitionBy("user_id", "movie_id").orderBy("year")
    # Ratings are added exactly, so that taking a vote back leaves no rounding error.
    vote, score = F.col("rating").isNotNull().cast("long"), F.coalesce(F.col("rating").cast("decimal(28,10)"), F.lit(0))
    changes = (
        ops.latest_by(ratings, ["user_id", "movie_id", "year"], ["rated_at"], ["rating"])
        .select("user_id", "movie_id", "year", vote.alias("vote"), score.alias("score"))
        .select(
            "movie_id",
            "year",
            (F.col("vote") - F.coalesce(F.lag("vote").over(by_user), F.lit(0))).alias("votes"),
            (F.col("score") - F.coalesce(F.lag("score").over(by_user), F.lit(0))).alias("scores"),
        )
        .groupBy("movie_id", "year")
        .agg(F.sum("votes").alias("votes"), F.sum("scores").alias("scores"))
    )
    upto = Window.partitionBy("movie_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    votes, scores = F.sum("votes").over(upto), F.sum("scores").over(upto)
    standings = changes.select(
        "movie_id", "year", votes.alias("votes"), F.try_divide(scores.cast("double"), votes).alias("mean_rating")
    )
    return ops.attach_labels(standings, ops.title_lookup(read_table(spark, root, "movies")), "movie_id").select(
        "movie_id", "year", "title", "votes", "mean_rating"
    )


MOVIE_SCORE_HISTORY_SQL = """
WITH rated AS (
    SELECT *, CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year FROM ratings
), years AS (
    SELECT DISTINCT movie_id, year FROM rated
), standing AS (
    SELECT y.movie_id, y.year, r.rating,
           row_number() OVER (PARTITION BY y.movie_id, y.year, r.user_id
                              ORDER BY r.rated_at DESC, r.rating DESC NULLS LAST) AS place
    FROM years y JOIN rated r ON r.movie_id = y.movie_id AND r.year <= y.year
)
SELECT movie_id, year, title, count(rating) AS votes, avg(rating) AS mean_rating
FROM standing LEFT JOIN (TITLES) AS titles USING (movie_id)
WHERE place = 1 GROUP BY ALL
""".replace("TITLES", TITLE_LOOKUP_SQL.strip())
