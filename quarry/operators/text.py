"""Text analytics: word tokens and counts, bigrams, hashtags, post lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import split_keep_leading, utf16_length, word_tokens
from quarry.operators.tables import top_k

# A piece is a hashtag when, after dropping leading characters up to U+0020,
# it starts with '#'.
HASHTAG_PIECE = r"\A[\x00-\x20]*#"


def tokenize_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per lower-case word token; the empty token of a blank line is kept."""
    return lines.select(F.explode(word_tokens(col)).alias("word"))


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences per word, most frequent first, ties by word."""
    return (
        tokenize_words(lines, col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("word").asc())
    )


def top_words(lines: DataFrame, k: int = 20, col: str = "value") -> DataFrame:
    """The ``k`` most frequent words with their rank."""
    counts = tokenize_words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select("rank", "word", "count")


def bigram_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of adjacent non-empty word pairs within one line."""
    words = F.filter(word_tokens(col), lambda t: t != F.lit(""))
    pairs = F.when(
        F.size(words) >= 2,
        F.zip_with(
            F.slice(words, 1, F.size(words) - 1),
            F.slice(words, 2, F.size(words) - 1),
            lambda a, b: F.struct(a.alias("first"), b.alias("second")),
        ),
    )
    return (
        lines.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def hashtags_of(text: Column | str) -> Column:
    """Hashtag pieces of a text: split on single spaces, keep pieces whose
    trimmed form starts with '#'; pieces stay untrimmed."""
    return F.filter(split_keep_leading(text, " "), lambda p: p.rlike(HASHTAG_PIECE))


def extract_hashtags(posts: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """One row per hashtag occurrence, carrying ``keep`` columns of its post."""
    keep = keep if keep is not None else ["seq", "posted_at"]
    return posts.select(*keep, F.explode(hashtags_of(text)).alias("hashtag"))


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """Per hashtag: every occurrence, and the number of distinct posts holding it."""
    return (
        extract_hashtags(posts, ["seq"])
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("seq").alias("posts"))
    )


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Posts per unordered pair of different hashtags used together.

    Re-delivered copies share ``seq`` and are one post.  Each post's distinct
    tags are sorted, so pairs come out as ``tag_a < tag_b`` in code-point
    order; pairs are generated inside the post's own row, and the count is a
    map-side-combined aggregate.
    """
    one_per_post = posts.select("seq", "text").dropDuplicates(["seq"])
    tags = one_per_post.select(F.array_sort(F.array_distinct(hashtags_of("text"))).alias("t"))
    pairs = F.expr(
        "flatten(transform(sequence(1, size(t) - 1), i -> "
        "transform(slice(t, i + 1, size(t) - i), b -> named_struct('tag_a', t[i - 1], 'tag_b', b))))"
    )
    return (
        tags.where(F.size("t") >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def text_length_stats(posts: DataFrame, text: str = "text") -> DataFrame:
    """Count, total, truncated mean and maximum UTF-16 length of non-NULL texts.

    One global aggregate with partial aggregation per task.
    """
    n = utf16_length(text)
    agg = posts.agg(
        F.count(text).alias("posts"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_chars"),
        F.max(n).cast("long").alias("max_chars"),
    )
    return agg.select(
        "posts",
        "total_chars",
        F.when(F.col("posts") > 0, F.expr("total_chars div posts")).cast("long").alias("mean_chars"),
        "max_chars",
    )
