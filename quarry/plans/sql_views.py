"""The same analytics stated in Spark SQL over temporary views.

``sql_over_views`` registers DataFrames as views and runs one statement, so
teams that prefer SQL get the same plans as the DataFrame jobs (Catalyst
optimizes both identically).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text, weblogs
from quarry.sources.tables import read_table

# Mean friend count per age.
FRIENDS_AVERAGE_BY_AGE = """
SELECT age, avg(friends_count) AS average_friends FROM friends GROUP BY age ORDER BY age NULLS FIRST
"""

# Ratings per rating value; count(rating) reports 0 for the NULL group.
RATING_HISTOGRAM = """
SELECT rating, count(rating) AS count FROM ratings GROUP BY rating ORDER BY rating
"""

# Word frequencies, most frequent first.
WORD_FREQUENCY = """
SELECT word, count(*) AS count FROM words GROUP BY word ORDER BY count DESC, word
"""

# Vehicles whose colour matches the pattern exactly (case-sensitive LIKE).
BROWN_VEHICLES = """
SELECT name, color, model FROM vehicle WHERE color LIKE 'Brown'
"""

# Requests per user agent after dropping blank and hyphenated agents.
AGENT_COUNTS = """
SELECT agent, count(*) AS requests FROM records GROUP BY agent
"""


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def friends_average_by_age_sql(spark: SparkSession, root: str) -> DataFrame:
    return sql_over_views(spark, FRIENDS_AVERAGE_BY_AGE, friends=read_table(spark, root, "friends"))


def rating_histogram_sql(spark: SparkSession, root: str) -> DataFrame:
    return sql_over_views(spark, RATING_HISTOGRAM, ratings=read_table(spark, root, "ratings"))


def word_frequency_sql(spark: SparkSession, root: str) -> DataFrame:
    words = text.tokenize_words(read_table(spark, root, "book_lines"))
    return sql_over_views(spark, WORD_FREQUENCY, words=words)


def brown_vehicles_sql(spark: SparkSession, root: str) -> DataFrame:
    return sql_over_views(spark, BROWN_VEHICLES, vehicle=read_table(spark, root, "vehicles"))


def agent_counts_sql(spark: SparkSession, root: str) -> DataFrame:
    records = weblogs.filter_agents(weblogs.parse_access_log(read_table(spark, root, "access_log")))
    return sql_over_views(spark, AGENT_COUNTS, records=records.select("agent"))
