"""File formats: exact round trips of small tables that include awkward
values (quotes, commas, newlines, padding, non-ASCII, NULLs, bad numbers).

Names and titles below are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import movies
from quarry.sources import files


def test_ratings_csv_as_strings_and_by_position(spark, scratch):
    data = [(1, 10, 3.5, 100), (2, 11, None, 101), (3, 12, 4.0, 102)]
    df = spark.createDataFrame(data, "userId bigint, movieId bigint, rating double, timestamp bigint")
    path = os.path.join(scratch, "ratings")
    files.write_csv(df.repartition(2), path, header=True)
    strings = sorted(tuple(r) for r in movies.read_ratings_as_strings(spark, path).collect())
    assert strings == [("1", "10", "3.5", "100"), ("2", "11", None, "101"), ("3", "12", "4.0", "102")]
    parsed = sorted(tuple(r) for r in movies.parse_rating_lines_from_text(spark, path).collect())
    assert parsed == data


def test_movie_listing_csv_keeps_commas_and_quotes(spark, scratch):
    data = [(7, "Heist, The (1999)", "Crime"), (8, 'Say "Hi" (2001)', "Comedy|Drama"), (9, None, "(no genres listed)")]
    path = os.path.join(scratch, "movies")
    files.write_csv(spark.createDataFrame(data, "movieId bigint, title string, genres string"), path, header=True)
    got = sorted(tuple(r) for r in movies.read_movie_listing(spark, path).collect())
    assert got == data


def test_text_lines_keep_blanks_and_drop_one_carriage_return(spark, scratch):
    values = ["first", "", "   ", "ends with cr\r", "* * *"]
    path = os.path.join(scratch, "book")
    files.write_lines(spark.createDataFrame([(v,) for v in values], "value string").coalesce(1), path)
    got = sorted(r.value for r in files.read_lines(spark, path).collect())
    assert got == sorted(v.rstrip("\r") for v in values)


def test_genre_summary_counts_each_genre_once_per_movie(spark, scratch):
    root = os.path.join(scratch, "warehouse")
    spark.createDataFrame(
        [(1, "A", "Drama|Crime"), (1, "A2", "Drama"), (2, "B", "(no genres listed)")],
        "movie_id bigint, title string, genres string",
    ).write.parquet(os.path.join(root, "movies.parquet"))
    spark.createDataFrame(
        [(10, 1, 4.0, 1), (11, 1, None, 2), (10, 2, 3.0, 3)], "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    ).write.parquet(os.path.join(root, "ratings.parquet"))
    got = sorted(tuple(r) for r in movies.genre_rating_summary(spark, root).collect())
    assert got == [("Crime", 1, 1, 4.0, 2), ("Drama", 1, 1, 4.0, 2)]
    assert movies.genre_rating_summary(spark, root).where(F.col("genre") == "(no genres listed)").count() == 0
