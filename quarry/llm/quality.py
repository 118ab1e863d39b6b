"""Quality rules with thresholds learned from the corpus itself.

Every document gets a few measurements.  Per language and source a mergeable
quantile sketch of each measurement (counts per logarithmic bucket, as in
DDSketch: Masson et al., 2019) gives the usual range, and a document far above
the usual range of its own group is rejected.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.tables import map_columns, stored, text_key, without
from quarry.sources.tables import read_table

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~" + SYMBOLS
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Buckets of the sketch: a share ``v`` lies in bucket ``ceil(log(v / SMALLEST) / log(GROWTH))``,
#: so a quantile is known to 2% of its value, and a group has at most about 470 buckets.
SMALLEST = 1e-4
GROWTH = 1.02

_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_marks long, n_echoes long"
)


def repeated_words(words: list, window: int = 8) -> int:
    """Words inside ``window``-word sequences that occur at least twice in ``words``.

    Window identities are built exactly by doubling: equal pairs of equal
    halves get equal numbers.
    """
    count = len(words) - window + 1
    if count < 2:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < window:
        step = min(width, window - width)
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        unique, ids = np.unique(pairs, return_inverse=True)
        if len(unique) == len(pairs):
            return 0
        width += step
    twice = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-window][twice] += 1
    edges[window:][twice] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of the measured columns."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0,) * 8
    of_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    code_points = len(raw) - int(of_byte[0x80:0xC0].sum())
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE)]
    return (
        len(words),
        code_points - int(of_byte[list(WHITE)].sum()),
        int(of_byte[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(of_byte[list(MARKS)].sum()),
        sum(map(eq, words, words[1:])),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``lang``, ``source`` and the measurements of each document."""
    schema = f"doc_id long, text_key long, lang string, source string, {_MEASURES}"

    def make():
        names = [part.split()[0] for part in _MEASURES.split(", ")]

        def run(doc_id, key, lang, source, text):
            figures = zip(*map(measure, text), strict=True)
            known = {"doc_id": doc_id, "text_key": key, "lang": lang, "source": source}
            return known | dict(zip(names, figures, strict=True))

        return run

    return map_columns(docs.select("doc_id", text_key().alias("text_key"), "lang", "source", "text"), schema, make)


def _share(part: str, whole: str):
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: Shares judged against the group's usual range, each with the width that always counts as
#: usual, so that groups without any variation do not reject their first odd document.
SHARES = {
    "symbols": (_share, ("n_symbols", "word_chars"), 0.02),
    "marks": (_share, ("n_marks", "word_chars"), 0.05),
    "echoes": (_share, ("n_echoes", "n_words"), 0.05),
    "dup_lines": (_share, ("n_dup_lines", "n_lines"), 0.5),
}


def group_limits(
    shares: DataFrame, middle: float = 0.5, upper: float = 0.75, reach: float = 6.0, min_rows: int = 200, most: float = 2.0
) -> DataFrame:
    """Upper limits per language and source, from ``upper + reach * (upper - middle)`` of each level.

    ``shares`` has ``lang``, ``source`` and one column for each of
    :data:`SHARES`.  Sketches are counts per bucket, so merging them is a sum:
    the sketch of a language is the sum over its sources.  The limit
    of a group is the mean of its own and that of its language, which weighs as
    much as ``min_rows`` documents; so it is for a language and the whole
    corpus.  No group's limit is over ``most`` times that of its language, or a
    source full of junk would make junk usual.  Returns ``lang, source`` and a limit
    ``max_<share>`` for each share, one row per group; null languages and
    sources are groups of their own.
    """
    bucket = F.when(F.col("s.v") <= SMALLEST, 0).otherwise(F.ceil(F.log(F.col("s.v") / SMALLEST) / F.log(F.lit(GROWTH))))
    sketches = (
        shares.select(
            "lang",
            "source",
            F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("v")) for n in SHARES))).alias("s"),
        )
        .groupBy("lang", "source", F.col("s.name").alias("name"), bucket.cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sketches = stored(sketches, "quality-sketches")
    levels = []
    for keys in (["lang", "source"], ["lang"], []):
        merged = sketches.groupBy(*keys, "name", "bucket").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*keys, "name")
        merged = merged.withColumn("total", F.sum("n").over(group)).withColumn(
            "upto", F.sum("n").over(group.orderBy("bucket"))
        )

        def quantile(q):
            at = F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("bucket")))
            return F.when(at == 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(GROWTH), at))

        limits = merged.groupBy(*keys, "name").agg(
            F.first("total").alias("total"), quantile(middle).alias("mid"), quantile(upper).alias("top")
        )
        slack = F.create_map(*(x for n, (_, _, width) in SHARES.items() for x in (F.lit(n), F.lit(width))))
        limit = F.col("top") + F.greatest(reach * (F.col("top") - F.col("mid")), slack[F.col("name")])
        level = len(levels)
        levels.append(
            limits.groupBy(*(F.col(k).alias(f"{k}{level}") for k in keys)).agg(
                F.first("total").alias(f"total{level}"),
                *(F.max(F.when(F.col("name") == n, limit)).alias(f"{n}{level}") for n in SHARES),
            )
        )
    own, by_lang, overall = levels
    whole = overall.first()  # one row
    joined = own.join(by_lang, own.lang0.eqNullSafe(by_lang.lang1))

    def pick(name):
        def mean(level, wider):
            total = F.col(f"total{level}")
            return (total * F.col(f"{name}{level}") + min_rows * wider) / (total + min_rows)

        of_lang = mean(1, F.lit(whole[f"{name}2"] if whole else None).cast("double"))
        return F.least(mean(0, of_lang), most * of_lang)

    return joined.select(
        F.col("lang0").alias("lang"), F.col("source0").alias("source"), *(pick(n).alias(f"max_{n}") for n in SHARES)
    )


def judged(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30% of
    their words in repeated eight-word sequences.  ``kept`` is false for them
    and for documents above a limit of their language and source.  A null text
    has no words.  Repeated rows are judged alike; an empty table gives none.
    """
    rows = stored(measured(docs), "quality-measures")
    shares = rows.select("*", *(share(*columns).alias(n) for n, (share, columns, _) in SHARES.items()))
    limits = stored(group_limits(shares), "quality-limits").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"max_{n}" for n in SHARES)
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    usual = F.lit(True)
    for name in SHARES:
        usual = usual & (F.col(name) <= F.col(f"max_{name}"))
    return (
        shares.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & usual)
        .select(
            "doc_id",
            "text_key",
            "lang",
            "source",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            *SHARES,
            *(f"max_{n}" for n in SHARES),
        )
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    return without(docs, judged(docs).where(~F.col("kept")), "lang", "source")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict for every document of the corpus."""
    return judged(read_table(spark, root, "documents")).drop("text_key", "lang", "source")
