"""Book text jobs: tokens, word frequencies, bigrams, distinct words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sketches, text
from quarry.sources import files
from quarry.sources.tables import read_table


def read_book_lines_text(spark: SparkSession, text_path: str) -> DataFrame:
    """A plain text file as one row per line, blank lines kept."""
    return files.read_lines(spark, text_path)


def word_frequency_from_text(spark: SparkSession, text_path: str) -> DataFrame:
    """Word frequencies of a plain text book."""
    return text.word_counts(files.read_lines(spark, text_path))


def word_frequency(spark: SparkSession, root: str) -> DataFrame:
    return text.word_counts(read_table(spark, root, "book_lines"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize_words(read_table(spark, root, "book_lines"))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return text.top_words(read_table(spark, root, "book_lines"), 20)


def word_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    return text.bigram_counts(read_table(spark, root, "book_lines"))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    words = text.tokenize_words(read_table(spark, root, "book_lines"))
    est = sketches.approx_distinct(words, "word", rsd=sketches.FINE_DISTINCT_RSD)
    return est.select(F.col("estimate").alias("distinct_words"))


# Java-style split in SQL: strip trailing separators; a non-empty line that
# strips to nothing has no tokens.
_TOKENS_CTE = r"""
t AS (
  SELECT CASE WHEN s = '' AND value <> '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(s, '[^A-Za-z0-9_]+') END AS toks, rid
  FROM (SELECT value, regexp_replace(value, '[^A-Za-z0-9_]+$', '') AS s, row_number() OVER () AS rid
        FROM book_lines)
),
w AS (SELECT lower(unnest(toks)) AS word, rid FROM t)
"""

WORD_FREQUENCY_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, count(*) AS count FROM w GROUP BY word ORDER BY count DESC, word
"""

WORD_TOKENS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word FROM w
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM c) WHERE rank <= 20
"""

WORD_BIGRAM_COUNTS_SQL = f"""
WITH {_TOKENS_CTE},
f AS (SELECT rid, list_filter(list_transform(toks, lambda x: lower(x)), lambda x: x <> '') AS ws FROM t),
p AS (SELECT ws[i] AS first, ws[i + 1] AS second FROM f, range(1, len(ws)) AS r(i))
SELECT first, second, count(*) AS count FROM p GROUP BY first, second
"""

READ_BOOK_LINES_TEXT_SQL = r"""
SELECT regexp_replace(value, '\r$', '') AS value FROM book_lines
"""
